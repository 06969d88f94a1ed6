"""Column expressions used across the library (all Spark built-ins)."""

from scorekit.functions.hashing import (null_safe_hash, row_hash, seeded_hash,
                                        seeded_normal, seeded_unit)
from scorekit.functions.keys import derive_key, key_mod, key_number
from scorekit.functions.parsing import (null_token, parse_decimal_text,
                                        parse_iso_date, parse_utc_timestamp,
                                        parse_whole_number, with_utc_timestamps)
from scorekit.functions.periods import (month_index, seconds_between, utc_date,
                                        utc_month)

__all__ = [
    "derive_key", "key_mod", "key_number", "month_index", "null_safe_hash",
    "null_token", "parse_decimal_text", "parse_iso_date", "parse_utc_timestamp",
    "parse_whole_number", "row_hash", "seconds_between", "seeded_hash",
    "seeded_normal", "seeded_unit", "utc_date", "utc_month", "with_utc_timestamps",
]
