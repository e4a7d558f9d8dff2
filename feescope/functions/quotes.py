"""Row-level rules for quotes and offers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    format_string,
    lit,
    log1p,
    md5,
    quarter,
    substring,
    year,
)

from feescope.functions.numbers import is_number_between, parse_number
from feescope.schema import UNKNOWN

# Valid cost range in percent. Lower values are exchange-rate artefacts; higher values are outliers.
MIN_COST_PCT = 0.0
MAX_COST_PCT = 50.0

DEFAULT_AMOUNT_USD = 200.0
HELD_OUT_PCT = 20
SEED = 42


def has_usable_cost() -> Column:
    """Check whether ``total_cost_raw`` is a number within the valid range (inclusive)."""
    return is_number_between(col("total_cost_raw"), MIN_COST_PCT, MAX_COST_PCT)


def send_amount() -> Column:
    """Parse ``send_amount_raw`` as a number, returning null if it is invalid."""
    return parse_number(col("send_amount_raw"))


def amount_or_default(amount: Column) -> Column:
    return coalesce(amount, lit(DEFAULT_AMOUNT_USD))


def is_usable_amount(amount: Column) -> Column:
    """Check whether ``log1p`` is defined for the amount. Nulls pass because they use the default."""
    return amount_or_default(amount) > -1


def log_send_amount(amount: Column) -> Column:
    """Compute the amount feature, ln(1 + amount), or null if the amount is not usable."""
    return log1p(amount_or_default(amount))


def fill_unknown(column: str) -> Column:
    """Cast a categorical column to string and fill nulls with ``UNKNOWN``."""
    return expr(f"coalesce(string({column}), '{UNKNOWN}')")


def hash_bucket(key: Column, salt: str, n_buckets: int) -> Column:
    """Hash the salted key to a 0-based bucket, independent of row order and partitioning."""
    digest = md5(concat(lit(f"{salt}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % n_buckets


def holdout_bucket(quote_id: Column, seed: int) -> Column:
    """Return a bucket from 0 to 99. The lowest are held out, so a larger holdout contains a smaller one."""
    return hash_bucket(quote_id, str(seed), 100)


def is_held_out(
    quote_id: Column, percent: int = HELD_OUT_PCT, seed: int = SEED
) -> Column:
    """Check whether a quote is in the holdout set. The assignment is stable as the table grows."""
    return holdout_bucket(quote_id, seed) < percent


def period_of(moment: Column) -> Column:
    """Format a timestamp as its calendar quarter, e.g. ``2025_1Q``."""
    return format_string("%04d_%dQ", year(moment), quarter(moment))
