"""Row hashes and seeded pseudo-random draws.

``row_hash`` is the landing hash: SHA-256 of the non-NULL values joined with
``|``.  It skips NULLs and does not escape the separator, so ``('a', NULL,
'b')`` and ``('a', 'b', NULL)`` collide; ``null_safe_hash`` hashes a compact
JSON array instead and keeps positions.

Seeded draws come from an MD5 of the row key and the seed, never from
``rand``/``randn``, so values depend only on the key and not on partitioning
or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_HASH_SEPARATOR = "|"
# 2^32: the range of an eight-hex-digit hash prefix.
HASH_RANGE = 4294967296


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_hash(cols: Sequence[Column | str]) -> Column:
    """Lower-case hex SHA-256 of the non-NULL values joined with ``|``."""
    return F.sha2(F.concat_ws(ROW_HASH_SEPARATOR, *_cols(cols)), 256)


def null_safe_hash(cols: Sequence[Column | str]) -> Column:
    """Lower-case hex SHA-256 of the values as a compact JSON array.

    NULL stays ``null`` in its position, strings are JSON strings and
    non-ASCII text is kept as UTF-8.
    """
    as_text = [c.cast("string") for c in _cols(cols)]
    return F.sha2(F.to_json(F.array(*as_text)), 256)


def seeded_hash(key: Column | str, seed: int | str) -> Column:
    """First eight hex digits of MD5(key + '|' + seed), as an unsigned bigint."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(k.cast("string"), F.lit(f"{ROW_HASH_SEPARATOR}{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_unit(key: Column | str, seed: int | str) -> Column:
    """A repeatable uniform draw in [0, 1) from the key and seed."""
    return seeded_hash(key, seed) / F.lit(float(HASH_RANGE))


def seeded_normal(key: Column | str, seed: int | str) -> Column:
    """A repeatable standard-normal draw (Box-Muller over two seeded uniforms)."""
    u1 = (seeded_hash(key, f"{seed}a") + F.lit(1)) / F.lit(float(HASH_RANGE + 1))
    u2 = seeded_unit(key, f"{seed}b")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
