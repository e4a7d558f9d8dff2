"""Preparation of raw quotes for modelling, with reports on the rows dropped at each stage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from feescope.functions import quotes as rules
from feescope.functions.numbers import parse_number
from feescope.operators import distribution
from feescope.operators.joins import join_lookup
from feescope.operators.ordering import with_row_number
from feescope.schema import CATEGORICALS, COST, select_required
from feescope.workspace import materialize_with_size

# Minimum number of clean quotes for a corridor to have enough data to model.
MIN_CORRIDOR_QUOTES = 20

_ID_COLUMNS = ("quote_id", "period", "corridor", "firm")
_RAW_NUMERIC_COLUMNS = ("send_amount_raw", "total_cost_raw")
PREPARATION_COLUMNS = (*_ID_COLUMNS, *CATEGORICALS, *_RAW_NUMERIC_COLUMNS)

# Periods are bucketed (the ``era`` column) so that each bucket's bitmask fits in a positive long.
_PERIODS_PER_BITMASK = 63


def clean_target(quotes: DataFrame) -> DataFrame:
    """Keep the quotes or offers with a valid cost and add that cost as a numeric column."""
    cost = col("total_cost_raw").try_cast("double")
    return quotes.filter(rules.has_usable_cost()).withColumn(COST, cost)


def fill_categoricals(df: DataFrame) -> DataFrame:
    """Fill nulls with the unknown category in every categorical column present in ``df``."""
    present_columns = [name for name in CATEGORICALS if name in df.columns]
    return df.withColumns({name: rules.fill_unknown(name) for name in present_columns})


def corridor_volume(quotes: DataFrame) -> DataFrame:
    """Count the quotes in each non-null corridor."""
    return (
        quotes.dropna(subset="corridor")
        .groupBy("corridor")
        .agg(count("*").alias("n_quotes"))
    )


def drop_low_volume_corridors(
    quotes: DataFrame, min_quotes: int = MIN_CORRIDOR_QUOTES
) -> DataFrame:
    """Keep quotes whose corridor is non-null and has at least ``min_quotes`` quotes."""
    eligible = (
        corridor_volume(quotes).filter(col("n_quotes") >= min_quotes).select("corridor")
    )
    return join_lookup(
        quotes, eligible, ["corridor"], "left_semi", spread_by=["quote_id"]
    ).select(*quotes.columns)


def with_eligibility(
    quarterly_counts: DataFrame, min_quotes: int = MIN_CORRIDOR_QUOTES
) -> DataFrame:
    """Flag quarterly counts as ``eligible`` if their corridor has at least ``min_quotes`` in total."""
    volume = F.sum("n_quotes").over(Window.partitionBy("corridor"))
    return quarterly_counts.withColumn("eligible", volume >= min_quotes)


def prepare_quotes(
    quotes: DataFrame,
    min_quotes: int = MIN_CORRIDOR_QUOTES,
    held_out_pct: int = rules.HELD_OUT_PCT,
    seed: int = rules.SEED,
) -> DataFrame:
    """Keep quotes with a valid cost in eligible corridors, adding both numeric features and ``is_test``.

    Corridor volume and firm counts are computed in one aggregation and joined back once. Both are
    counted before quotes without a period or a valid amount are dropped.
    """
    cleaned = clean_target(
        select_required(quotes, PREPARATION_COLUMNS, "quotes")
    ).dropna(subset="corridor")
    quarterly_counts = cleaned.groupBy("corridor", "period").agg(
        count("*").alias("n_quotes"),
        count_distinct("firm").alias("corridor_firm_count"),
    )
    competition = with_eligibility(quarterly_counts, min_quotes).filter("eligible")
    competition = competition.select("corridor", "period", "corridor_firm_count")
    amount = col("send_amount")
    return (
        _with_firm_count(fill_categoricals(cleaned), competition)
        .withColumn("send_amount", rules.send_amount())
        .filter(rules.is_usable_amount(amount))
        .select(
            *_ID_COLUMNS,
            *CATEGORICALS,
            "send_amount",
            rules.log_send_amount(amount).alias("log_send_usd"),
            "corridor_firm_count",
            COST,
            rules.is_held_out(col("quote_id"), held_out_pct, seed).alias("is_test"),
        )
    )


def _with_firm_count(quotes: DataFrame, competition: DataFrame) -> DataFrame:
    """Inner join quotes to ``competition`` on corridor and period to add ``corridor_firm_count``.

    The lookup consists mostly of repeated keys. If it is too large to broadcast, each corridor's counts
    are packed into an array, with a bitmask marking the periods that have a count. The quotes are
    shuffled only if the packed lookup is also too large.
    """
    lookup = materialize_with_size(competition)
    if (
        not lookup.fits_broadcast
        and (
            periods := materialize_with_size(_assign_period_bits(lookup.frame))
        ).fits_broadcast
    ):
        period_bits = broadcast(periods.frame)
        entries = collect_list(
            struct("bit", col("corridor_firm_count").cast("int").alias("n_firms"))
        )
        buckets = lookup.frame.join(period_bits, "period").groupBy("corridor", "era")
        counts = sort_array(entries)["n_firms"]
        packed = materialize_with_size(
            buckets.agg(bit_or("bit").alias("bits"), counts.alias("counts"))
        )
        if packed.fits_broadcast:
            joined = quotes.join(period_bits, "period").join(
                broadcast(packed.frame), ["corridor", "era"]
            )
            firm_count = expr(
                "bigint(get(counts, bit_count(bits & (bit - 1)))) AS corridor_firm_count"
            )
            return joined.filter("(bits & bit) != 0").select(
                *quotes.columns, firm_count
            )
    return join_lookup(
        quotes, lookup, ["corridor", "period"], spread_by=["quote_id"], unique_keys=True
    )


def _assign_period_bits(df: DataFrame) -> DataFrame:
    """Assign each distinct period a bucket (``era``) and a ``bit`` in that bucket's bitmask."""
    return with_row_number(
        df.select("period").distinct(), [], ["period"], "n"
    ).selectExpr(
        "period",
        f"n div {_PERIODS_PER_BITMASK} AS era",
        f"shiftleft(1L, int(n % {_PERIODS_PER_BITMASK})) AS bit",
    )


def training(prepared: DataFrame) -> DataFrame:
    return prepared.filter(~col("is_test"))


def filter_test_set(prepared: DataFrame) -> DataFrame:
    return prepared.filter("is_test")


def rejected_quotes(
    quotes: DataFrame, min_quotes: int = MIN_CORRIDOR_QUOTES
) -> DataFrame:
    """Return exactly the quotes that ``prepare_quotes`` drops, each with its first rejection reason."""
    report_columns = ("period", "corridor", *_RAW_NUMERIC_COLUMNS)
    quotes = select_required(quotes, ("quote_id", *report_columns), "quotes")
    cost = parse_number(col("total_cost_raw"))
    reason = (
        when(isnull("total_cost_raw"), "cost_missing")
        .when(cost.isNull(), "cost_not_number")
        .when(cost < rules.MIN_COST_PCT, "cost_negative")
        .when(cost > rules.MAX_COST_PCT, "cost_too_high")
        .when(isnull("corridor"), "corridor_missing")
        .when(col("n_quotes") < min_quotes, "corridor_thin")
        .when(isnull("period"), "period_missing")
        .when(~rules.is_usable_amount(rules.send_amount()), "amount_unusable")
    )
    volume = corridor_volume(clean_target(quotes))
    return (
        join_lookup(quotes, volume, ["corridor"], "left", spread_by=["quote_id"])
        .select("quote_id", reason.alias("reason"), *report_columns)
        .dropna(subset="reason")
    )


def stage_counts(
    quotes: DataFrame,
    min_quotes: int = MIN_CORRIDOR_QUOTES,
    held_out_pct: int = rules.HELD_OUT_PCT,
    seed: int = rules.SEED,
) -> DataFrame:
    """Count the quotes and corridors remaining after each preparation stage, in one scan with no join."""
    quotes = select_required(
        quotes, ("quote_id", "period", "corridor", *_RAW_NUMERIC_COLUMNS), "quotes"
    )
    checks = quotes.select(
        "corridor",
        rules.has_usable_cost().alias("clean"),
        (isnotnull("period") & rules.is_usable_amount(rules.send_amount())).alias(
            "complete"
        ),
        rules.is_held_out(col("quote_id"), held_out_pct, seed).alias("is_test"),
    )
    is_valid = col("clean") & col("complete")
    corridor_counts = checks.groupBy("corridor").agg(
        count("*").alias("n_raw"),
        count_if("clean").alias("n_clean"),
        count_if(is_valid).alias("n_ready"),
        count_if(is_valid & col("is_test")).alias("n_test"),
    )
    is_eligible = isnotnull("corridor") & (col("n_clean") >= min_quotes)
    counts_by_stage = {
        "raw": col("n_raw"),
        "clean": col("n_clean"),
        "volume": when(is_eligible, col("n_clean")),
        "prepared": when(is_eligible, col("n_ready")),
        "train": when(is_eligible, col("n_ready") - col("n_test")),
        "test": when(is_eligible, col("n_test")),
    }

    def summarize_stage(stage: str, n_rows: Column) -> Column:
        return struct(
            lit(stage).alias("stage"),
            coalesce(F.sum(n_rows), lit(0)).alias("n_rows"),
            count(when(n_rows > 0, col("corridor"))).alias("n_corridors"),
        )

    stages = array(
        *(summarize_stage(stage, n_rows) for stage, n_rows in counts_by_stage.items())
    )
    return corridor_counts.agg(stages.alias("stages")).select(inline("stages"))


def target_summary(quotes: DataFrame) -> DataFrame:
    """Count all quotes and those with a valid cost, and compute the mean and exact median cost."""
    costs = clean_target(select_required(quotes, ["total_cost_raw"], "quotes"))
    return distribution.build_frequency_table(costs, [], col(COST)).agg(
        lit(quotes.count()).cast("long").alias("n_raw"),
        distribution.count().alias("n_clean"),
        distribution.mean().alias("mean_cost_pct"),
        distribution.quantile(0.5).alias("median_cost_pct"),
    )
