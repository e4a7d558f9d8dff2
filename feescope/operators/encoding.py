"""DataFrame-based feature encoding for prepared quotes.

A categorical with k levels is one-hot encoded as k - 1 indicators; its first level in code-point
order is dropped as the baseline. Levels are never collected to the driver, so high cardinality is safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    covar_pop,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from feescope.functions.arrays import position_in
from feescope.functions.errors import has_variance
from feescope.functions.quotes import fill_unknown
from feescope.operators.joins import join_lookup
from feescope.operators.ordering import with_row_number
from feescope.operators.preparation import fill_categoricals
from feescope.schema import CATEGORICALS, COST, NUMERICS, select_required
from feescope.workspace import materialize, create_small_dataframe

LEVEL_KEY = ("input_column", "category_level")


def unpivot_categoricals(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the nine categorical columns of ``df`` to one row each, retaining ``id_cols``."""
    return df.unpivot(list(id_cols), list(CATEGORICALS), *LEVEL_KEY)


def _level_statistics(prepared: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by level and add the ``feature_name`` and ``is_baseline`` columns."""
    levels = materialize(
        unpivot_categoricals(prepared, COST).groupBy(*LEVEL_KEY).agg(*agg_exprs)
    )
    baselines = levels.groupBy("input_column").agg(
        F.min("category_level").alias("baseline")
    )
    return join_lookup(
        levels, baselines, ["input_column"], spread_by=["category_level"]
    ).select(
        concat_ws("_", *LEVEL_KEY).alias("feature_name"),
        (col("category_level") == col("baseline")).alias("is_baseline"),
        *levels.columns,
    )


def feature_schema(prepared: DataFrame) -> DataFrame:
    """Return every numeric feature and level with its ``feature_index`` (null for baseline levels)."""
    levels = _level_statistics(prepared, count("*").alias("n_quotes"))
    column_order = position_in(CATEGORICALS, col("input_column"))
    numbered = with_row_number(
        levels, ["is_baseline"], [column_order, "category_level"], "position"
    )
    index = when(~col("is_baseline"), col("position") + len(NUMERICS) - 1)
    indicators = numbered.select(
        "feature_name", *LEVEL_KEY, index.cast("int").alias("feature_index"), "n_quotes"
    )
    numerics = (
        levels.filter(col("input_column") == CATEGORICALS[0])
        .agg(coalesce(F.sum("n_quotes"), lit(0)).alias("n_quotes"))
        .select(
            posexplode(lit(list(NUMERICS))).alias("feature_index", "feature_name"),
            "n_quotes",
        )
        .withColumn("input_column", col("feature_name"))
    )
    return indicators.unionByName(numerics, allowMissingColumns=True)


def sparse_features(df: DataFrame, id_col: str, features: DataFrame) -> DataFrame:
    """Encode ``df`` in sparse long format, with one row per numeric feature or non-zero indicator.

    ``features`` maps ``feature_name`` to ``feature_index``. It defines the encoding, so a row's
    features never depend on other rows; levels missing from it produce no indicator.
    """
    numerics = [(lit(name), col(name).cast("double")) for name in NUMERICS]
    indicators = [
        (concat(lit(f"{name}_"), fill_unknown(name)), lit(1.0)) for name in CATEGORICALS
    ]
    entries = [
        struct(name.alias("feature_name"), value.alias("feature_value"))
        for name, value in numerics + indicators
    ]
    indexes = features.select("feature_name", col("feature_index").cast("int")).dropna()
    return join_lookup(
        df.select(id_col, inline(array(*entries))),
        indexes,
        ["feature_name"],
        spread_by=[id_col],
    ).select(id_col, "feature_index", "feature_name", "feature_value")


def feature_correlation(prepared: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` features by absolute Pearson correlation with cost.

    An indicator's correlation is derived from its level's count and mean cost, so no design matrix
    is built. Constant features are excluded, and the result is empty if the cost is constant.
    """
    cost = col(COST)

    def std(value: Column) -> Column:
        return when(has_variance(value), stddev_pop(value))

    global_stats = prepared.agg(
        count("*").alias("n"),
        avg(cost).alias("mean"),
        std(cost).alias("std"),
        *(
            try_divide(covar_pop(name, cost), std(col(name)) * std(cost)).alias(name)
            for name in NUMERICS
        ),
    ).first()
    numerics = create_small_dataframe(
        prepared.sparkSession,
        [(name, global_stats[name]) for name in NUMERICS],
        "feature_name string, correlation double",
    )
    odds = try_divide(col("n"), global_stats.n - col("n"))
    correlation = try_divide(
        col("mean") - global_stats.mean, lit(global_stats.std)
    ) * sqrt(odds)
    indicators = (
        _level_statistics(prepared, count("*").alias("n"), avg(cost).alias("mean"))
        .filter(~col("is_baseline"))
        .select("feature_name", correlation.alias("correlation"))
    )
    sort_order = [F.round("abs_corr", 9).desc(), "feature_name"]
    top_features = (
        indicators.union(numerics)
        .dropna()
        .withColumn("abs_corr", F.abs("correlation"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_order))
    return top_features.select(rank.cast("long").alias("rank"), "*")


def unseen_levels(
    quotes: DataFrame, offers: DataFrame, model_levels: DataFrame
) -> DataFrame:
    """Count occurrences in raw quotes and offers of each level that the model was not trained on."""
    quotes = select_required(quotes, CATEGORICALS, "quotes")
    offers = select_required(offers, ("offer_id", *CATEGORICALS), "offers").distinct()
    combined = fill_categoricals(quotes.unionByName(offers, allowMissingColumns=True))
    level_counts = (
        unpivot_categoricals(combined, "offer_id")
        .groupBy(*LEVEL_KEY)
        .agg(
            count_if(isnull("offer_id")).alias("n_quotes"),
            count("offer_id").alias("n_offers"),
        )
    )
    training_levels = model_levels.select(
        "input_column", explode("levels").alias("category_level")
    )
    return level_counts.join(training_levels, list(LEVEL_KEY), "left_anti")
