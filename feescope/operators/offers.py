"""Validation of offer prices published by providers or reported by users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
)

from feescope.functions import quotes as rules
from feescope.functions.numbers import round_half_even
from feescope.functions.pricing import is_overpriced
from feescope.models.ensemble import TreeEnsemble
from feescope.operators.catalog import with_competition
from feescope.operators.joins import join_lookup
from feescope.operators.preparation import clean_target
from feescope.schema import CATEGORICALS, COST, PREDICTION, SERVICE, select_required
from feescope.workspace import SizedFrame

# Columns required to price an offer.
PRICING_COLUMNS = ("offer_id", "corridor", *CATEGORICALS, "send_amount_raw")


def deduplicate_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per offer with ``offer_id`` and the given columns.

    Redelivered offers are exact duplicates, so any projection that includes the id is sufficient.
    """
    return select_required(
        offers, dict.fromkeys(("offer_id", *columns)), "offers"
    ).distinct()


def with_model_inputs(
    offers: DataFrame, competition: DataFrame | SizedFrame
) -> DataFrame:
    """Add the numeric model features, including the current firm count of each offer's corridor."""
    return (
        with_competition(offers, competition, "offer_id")
        .withColumn("send_amount", rules.amount_or_default(rules.send_amount()))
        .withColumn("log_send_usd", rules.log_send_amount(col("send_amount")))
    )


def predict_fair_price(
    offers: DataFrame, competition: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Predict each offer's fair cost to 2 decimals; null only if the log of its amount is undefined."""
    offers = deduplicate_offers(offers, *PRICING_COLUMNS, "firm")
    return model.predict(with_model_inputs(offers, competition)).select(
        "offer_id",
        "corridor",
        "firm",
        "send_amount",
        "corridor_firm_count",
        round_half_even(col(PREDICTION), 2).alias("predicted_total_cost_pct"),
    )


def score_offers(
    offers: DataFrame, competition: DataFrame | SizedFrame, model: TreeEnsemble
) -> DataFrame:
    """Add the actual and predicted cost, dropping offers without a valid cost or a prediction."""
    scored = model.predict(with_model_inputs(clean_target(offers), competition))
    return scored.dropna(subset=PREDICTION)


def overpriced_offers(scored: DataFrame) -> DataFrame:
    """Filter the output of ``score_offers`` to overpriced offers."""
    return scored.filter(is_overpriced(col(COST), col(PREDICTION))).select(
        "offer_id",
        "origin",
        "corridor",
        "firm",
        round_half_even(col(COST), 2).alias("actual_cost_pct"),
        round_half_even(col(PREDICTION), 2).alias("predicted_fair_cost_pct"),
    )


def join_quoted_prices_as_of(offers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each offer to its service's quoted prices from the latest quarter at or before its own.

    The as-of join is computed on one row per service and quarter: quote and offer quarters are
    unioned, then the quoted prices are forward-filled in period order.
    """
    offers = deduplicate_offers(offers, "origin", "seen_at", *SERVICE, "total_cost_raw")
    offers = clean_target(offers).withColumn("period", rules.period_of(col("seen_at")))
    quotes = select_required(quotes, (*SERVICE, "period", "total_cost_raw"), "quotes")
    join_keys = (*SERVICE, "period")
    quoted_costs = clean_target(quotes).dropna(subset="period").select(*join_keys, COST)
    price_stats = struct(
        col("period").alias("survey_period"),
        count(COST).alias("n_survey_quotes"),
        F.min(COST).alias("survey_min_pct"),
        avg(COST).alias("survey_mean_pct"),
        F.max(COST).alias("survey_max_pct"),
    )
    service_window = Window.partitionBy(*SERVICE).orderBy("period")
    as_of_prices = (
        quoted_costs.unionByName(offers.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            when(count(COST) > 0, price_stats).alias("prices"),
            bool_or(isnull(COST)).alias("offered"),
        )
        .withColumn("prices", last("prices", ignorenulls=True).over(service_window))
        .filter(col("offered") & isnotnull("prices"))
        .select(*join_keys, "prices.*")
    )
    return join_lookup(
        offers,
        as_of_prices,
        join_keys,
        "left",
        spread_by=["offer_id"],
        nulls_match=True,
    ).select(
        "offer_id",
        "origin",
        col("period").alias("offer_period"),
        col(COST).alias("offer_cost_pct"),
        "survey_period",
        coalesce("n_survey_quotes", lit(0)).alias("n_survey_quotes"),
        "survey_min_pct",
        "survey_mean_pct",
        "survey_max_pct",
        (col(COST) > col("survey_max_pct")).alias("above_survey"),
    )
