"""Price analysis from model predictions on the catalog at standard amounts, independent of requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    when,
)

from feescope.functions.pricing import meets_target
from feescope.functions.quotes import DEFAULT_AMOUNT_USD, log_send_amount
from feescope.functions.services import SPEED_CHOICES, is_fast, price_sort_key
from feescope.models.ensemble import TreeEnsemble
from feescope.operators.comparison import expand_by_speed
from feescope.operators.joins import join_lookup
from feescope.operators.ordering import with_run_number
from feescope.schema import ROUTE, SERVICE
from feescope.workspace import create_small_dataframe

# Send amounts selectable in the comparison form.
FORM_AMOUNTS = range(50, 10_001, 50)


def predict_cost_at_amount(
    catalog: DataFrame,
    model: TreeEnsemble,
    amount: float = DEFAULT_AMOUNT_USD,
    output: str = "cost_pct",
) -> DataFrame:
    """Add each service's predicted cost for the given send amount."""
    return model.predict(
        catalog.withColumn("log_send_usd", log_send_amount(lit(amount))), output
    )


def build_price_board(catalog: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute the minimum, mean and maximum predicted cost per route and speed choice."""
    matching_pct = when(col("fits"), col("cost_pct"))
    matching_sort_key = when(col("fits"), price_sort_key(col("cost_pct")))
    return (
        expand_by_speed(
            predict_cost_at_amount(catalog, model), lit(list(SPEED_CHOICES))
        )
        .groupBy(*ROUTE, "speed")
        .agg(
            count_if("fits").alias("n_services"),
            min_by("firm", matching_sort_key).alias("cheapest_firm"),
            F.min(matching_pct).alias("cheapest_pct"),
            avg(matching_pct).alias("avg_pct"),
            F.max(matching_pct).alias("dearest_pct"),
        )
        .withColumn("meets_target", meets_target(col("cheapest_pct")))
    )


def amount_regressivity(
    catalog: DataFrame,
    model: TreeEnsemble,
    small_amount: int = 200,
    large_amount: int = 500,
) -> DataFrame:
    """Compare the percentage cost of a small transfer with that of a large one on each route."""
    priced = predict_cost_at_amount(
        predict_cost_at_amount(catalog, model, small_amount, "small"),
        model,
        large_amount,
        "large",
    )
    return priced.groupBy(*ROUTE).agg(
        count("*").alias("n_services"),
        count_if(col("small") > col("large")).alias("n_regressive"),
        avg("small").alias(f"avg_pct_{small_amount}"),
        avg("large").alias(f"avg_pct_{large_amount}"),
        F.min("small").alias(f"cheapest_pct_{small_amount}"),
        F.min("large").alias(f"cheapest_pct_{large_amount}"),
        when(avg("large") > 0, avg("small") / avg("large")).alias("cost_ratio"),
    )


def cheapest_firm_by_amount(
    catalog: DataFrame, model: TreeEnsemble, amounts: Sequence[int] = FORM_AMOUNTS
) -> DataFrame:
    """Find each route's ranges of consecutive ``amounts`` that share the same cheapest firm.

    Services are priced once per amount band of the model, not once per amount.
    """
    amounts_df = create_small_dataframe(
        catalog.sparkSession, [(amount,) for amount in amounts], "amount int"
    )
    bands = (
        model.with_amount_band(amounts_df, "amount")
        .groupBy("log_send_usd")
        .agg(F.min("amount"), F.max("amount"))
        .collect()
    )
    bands_sql = ", ".join(
        f"struct({low} AS amount_from, {high} AS amount_to)" for _, low, high in bands
    )
    service_bands = catalog.select("*", inline(expr(f"array({bands_sql})")))
    service_bands = service_bands.withColumn(
        "log_send_usd", log_send_amount(col("amount_from"))
    )
    cheapest_per_band = (
        model.predict(service_bands, "pct")
        .groupBy(*ROUTE, "amount_from", "amount_to")
        .agg(
            min_by("firm", price_sort_key(col("pct"))).alias("firm"),
            F.min("pct").alias("pct"),
        )
    )
    return (
        with_run_number(cheapest_per_band, ROUTE, "amount_from", "firm")
        .groupBy(*ROUTE, "run")
        .agg(
            F.min("amount_from").alias("amount_from"),
            F.max("amount_to").alias("amount_to"),
            F.min("firm").alias("firm"),
            min_by("pct", "amount_from").alias("pct_from"),
            max_by("pct", "amount_from").alias("pct_to"),
        )
        .drop("run")
    )


def speed_premium_by_competition(catalog: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute the cheapest fast service's premium over the cheapest overall, by corridor firm count."""
    fast_pct = when(is_fast(col("speed_actual")), col("cost_pct"))
    return (
        predict_cost_at_amount(catalog.dropna(subset="corridor"), model)
        .groupBy("corridor", "corridor_firm_count")
        .agg(
            F.min("cost_pct").alias("cheapest"),
            (F.min(fast_pct) - F.min("cost_pct")).alias("premium"),
        )
        .groupBy("corridor_firm_count")
        .agg(
            count("*").alias("n_corridors"),
            count("premium").alias("n_with_fast"),
            count_if(col("premium") == 0).alias("n_fast_is_cheapest"),
            avg("cheapest").alias("avg_cheapest_pct"),
            avg("premium").alias("avg_premium_pp"),
        )
    )


def competition_feature_skew(
    catalog: DataFrame, prepared: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Compare each corridor's mean predicted cost under its serving and latest training firm counts."""
    training_counts = (
        prepared.select("corridor", "period", "corridor_firm_count")
        .distinct()
        .groupBy("corridor")
        .agg(
            F.max("period").alias("training_period"),
            max_by("corridor_firm_count", "period").alias("training_count"),
        )
    )
    services = join_lookup(catalog, training_counts, ["corridor"], spread_by=SERVICE)
    services = services.withColumnRenamed("corridor_firm_count", "serving_count")
    for feature_source in ("serving", "training"):
        features = services.withColumn(
            "corridor_firm_count", col(f"{feature_source}_count")
        )
        services = predict_cost_at_amount(
            features, model, output=f"{feature_source}_pct"
        )
    count_columns = ("serving_count", "training_period", "training_count")
    counts_differ = col("serving_count") != col("training_count")
    return (
        services.groupBy("corridor", *count_columns)
        .agg(
            count("*").alias("n_services"),
            avg("serving_pct").alias("serving_avg_pct"),
            avg("training_pct").alias("training_avg_pct"),
        )
        .select(
            "corridor",
            "n_services",
            *count_columns,
            counts_differ.alias("differs"),
            "serving_avg_pct",
            "training_avg_pct",
        )
    )
