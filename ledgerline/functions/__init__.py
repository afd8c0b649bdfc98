"""Column expressions: all built-in Spark functions, evaluated inside whole-stage codegen."""

from ledgerline.functions.cleaning import to_flag, to_int_prefix, trim_space
from ledgerline.functions.dates import days_between, month_bucket, utc_day, utc_hour
from ledgerline.functions.keys import fold_key, name_key, product_key
from ledgerline.functions.numeric import percent, round1

__all__ = [
    "to_flag",
    "to_int_prefix",
    "trim_space",
    "days_between",
    "month_bucket",
    "utc_day",
    "utc_hour",
    "fold_key",
    "name_key",
    "product_key",
    "percent",
    "round1",
]
