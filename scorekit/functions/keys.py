"""Key arithmetic on formatted identifiers such as ``O00000001234``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_number(c: Column | str) -> Column:
    """The whole number after an id's first character, or NULL.

    ``O1000001`` gives 1000001; ids whose tail is empty or not all digits, and
    NULL ids, give NULL.  Held as ``decimal(38,0)`` so long tails do not wrap.
    """
    tail = F.substring(_col(c), 2, 1 << 30)
    return F.when(tail.rlike(ALL_DIGITS), tail.try_cast("decimal(38,0)"))


def key_mod(c: Column | str, modulus: int) -> Column:
    """The number after an id's first character, of any length, mod ``modulus`` as a bigint.

    NULL where there is no number.  Tails beyond 38 digits are reduced digit by
    digit.
    """
    tail = F.substring(_col(c), 2, 1 << 30)
    digits = F.transform(F.sequence(F.lit(1), F.length(tail)), lambda i: F.substr(tail, i, F.lit(1)).cast("bigint"))
    reduced = F.aggregate(digits, F.lit(0).cast("bigint"), lambda rest, digit: (rest * 10 + digit) % modulus)
    short = F.pmod(key_number(c), F.lit(modulus)).cast("bigint")
    return F.when(F.length(tail) <= 38, short).when(tail.rlike(ALL_DIGITS), reduced)


def derive_key(c: Column | str, modulus: int, prefix: str = "S", width: int = 3) -> Column:
    """Format ``key_number mod modulus + 1`` as ``prefix`` + zero-padded digits.

    With modulus 40, prefix ``S`` and width 3, ``O1000001`` gives ``S002``.
    """
    n = key_mod(c, modulus) + F.lit(1)
    return F.when(n.isNotNull(), F.format_string(f"{prefix}%0{width}d", n))
