"""Find the cheapest services for each request's route and send amount.

Requests are not scored individually. Requests with the same route, model amount band and speed
share a *query* (``QUERY_KEY``). Each query is scored and ranked once and the result is joined back
to its requests, so scoring cost does not grow with the number of requests per query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnan,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from feescope.functions import pricing
from feescope.functions.quotes import amount_or_default
from feescope.functions.services import (
    SPEED_CHOICES,
    fits_speed,
    is_fast,
    price_sort_key,
    service_label,
)
from feescope.models.ensemble import TreeEnsemble
from feescope.operators.joins import join_lookup
from feescope.operators.preparation import fill_categoricals
from feescope.schema import ROUTE, SERVICE, select_required
from feescope.workspace import SizedFrame

# The defaults and limits of the comparison form.
AMOUNT_RANGE = (10.0, 10_000.0)
TOP_N_RANGE = (5, 30)
DEFAULT_SPEED = "any"
DEFAULT_TOP_N = 10

REQUEST_COLUMNS = ("request_id", *ROUTE, "amount_usd", "speed", "top_n")
PRICE_POINT = (*ROUTE, "log_send_usd")
QUERY_KEY = (*PRICE_POINT, "speed")

_DISPLAY_NAMES = {
    "firm_type": "type",
    "payment_instrument": "pay_with",
    "speed_actual": "speed",
    "pickup_method": "pickup_as",
}


def validate_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate requests, apply defaults and add a validation ``status``, retaining ``extra_cols``."""
    amount = col("amount_usd")
    status = (
        when(isnull("source_name") | isnull("destination_name"), "missing_country")
        .when(amount.isNull() | ~amount.between(*AMOUNT_RANGE), "bad_amount")
        .when(~col("speed").isin(*SPEED_CHOICES), "bad_speed")
        .when(~col("top_n").between(*TOP_N_RANGE), "bad_top_n")
        .otherwise("valid")
    )
    return (
        select_required(requests, (*REQUEST_COLUMNS, *extra_cols), "requests")
        .distinct()
        .fillna({"speed": DEFAULT_SPEED, "top_n": DEFAULT_TOP_N})
        .withColumn("amount_usd", when(~isnan(amount), amount_or_default(amount)))
        .withColumn("status", status)
    )


def is_valid() -> Column:
    return col("status") == "valid"


def valid_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    return validate_requests(requests, *extra_cols).filter(is_valid()).drop("status")


def price_services(
    valid_df: DataFrame, catalog: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Predict the price, fee and payout of every service on each request's route, regardless of speed."""
    requests = model.with_amount_band(valid_df, "amount_usd")
    service_cols = (*SERVICE, "speed_actual")
    candidates = join_lookup(
        catalog, requests.select(*PRICE_POINT).distinct(), ROUTE, spread_by=SERVICE
    )
    prices = model.predict(candidates, "pred_cost_pct").select(
        *PRICE_POINT, *service_cols, "pred_cost_pct"
    )
    pct = col("pred_cost_pct")
    amount = col("amount_usd")
    return join_lookup(requests, prices, PRICE_POINT, spread_by=["request_id"]).select(
        "request_id",
        *service_cols,
        amount,
        pct,
        pricing.fee(pct, amount).alias("pred_cost_usd"),
        pricing.payout(pct, amount).alias("amount_received_usd"),
    )


def find_eligible_services(
    queries: DataFrame, catalog: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Return the services that meet each distinct query's speed requirement, with their ``cost_pct``."""
    price_points = queries.groupBy(*PRICE_POINT).agg(
        collect_set("speed").alias("speeds")
    )
    candidates = join_lookup(catalog, price_points, ROUTE, spread_by=SERVICE)
    return expand_by_speed(model.predict(candidates, "cost_pct"), col("speeds")).filter(
        "fits"
    )


def expand_by_speed(services: DataFrame, speeds: Column) -> DataFrame:
    """Explode to one row per service and ``speed``; ``fits`` flags whether the service meets that speed."""
    exploded = services.withColumn("speed", explode(speeds))
    return exploded.withColumn("fits", fits_speed(col("speed_actual"), col("speed")))


def rank_services(eligible: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` cheapest services per query. Spark applies the limit before the shuffle."""
    price_window = Window.partitionBy(*QUERY_KEY).orderBy(
        price_sort_key(col("cost_pct"))
    )
    return eligible.withColumn("rank", row_number().over(price_window)).filter(
        col("rank") <= top_n
    )


def top_services(
    valid_df: DataFrame, catalog: DataFrame, model: TreeEnsemble, columns: Sequence[str]
) -> DataFrame:
    """Return each request's ``top_n`` cheapest eligible services, with the given catalog ``columns``."""
    requests = model.with_amount_band(valid_df, "amount_usd")
    ranked = rank_services(
        find_eligible_services(requests, catalog, model), TOP_N_RANGE[1]
    )
    rank = col("rank")
    pct = col("cost_pct")
    amount = col("amount_usd")
    return (
        join_lookup(
            requests,
            ranked.select(*QUERY_KEY, rank, *columns, pct),
            QUERY_KEY,
            spread_by=["request_id"],
        )
        .filter(rank <= col("top_n"))
        .select(
            "request_id",
            rank.cast("long"),
            *columns,
            pct,
            pricing.fee(pct, amount).alias("cost_usd"),
            pricing.payout(pct, amount).alias("receive_usd"),
            pricing.price_band(rank, pct).alias("price_band"),
        )
    )


def compare_services(
    valid_df: DataFrame, catalog: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Build the comparison table from ``top_services``, using user-facing column names."""
    comparison = top_services(valid_df, catalog, model, ("firm", *_DISPLAY_NAMES))
    return fill_categoricals(comparison).withColumnsRenamed(_DISPLAY_NAMES)


def format_comparison(comparison: DataFrame) -> DataFrame:
    """Format the percentage and dollar columns of ``compare_services`` as display strings."""
    usd_cols = {
        name: pricing.format_dollars(col(name)) for name in ("cost_usd", "receive_usd")
    }
    return comparison.withColumns(
        {"cost_pct": pricing.format_percent(col("cost_pct")), **usd_cols}
    )


def summarize_queries(eligible: DataFrame) -> DataFrame:
    """Return each query's eligible service count, mean price, cheapest service and cheapest fast service."""
    service = struct(
        "firm", "payment_instrument", "pickup_method", "speed_actual", "cost_pct"
    )
    sort_key = price_sort_key(col("cost_pct"))
    cheapest = col("best")
    cheapest_fast = col("fast")
    return (
        eligible.groupBy(*QUERY_KEY)
        .agg(
            count("*").alias("n_services"),
            avg("cost_pct").alias("avg_pct"),
            min_by(service, sort_key).alias("best"),
            min_by(service, when(is_fast(col("speed_actual")), sort_key)).alias("fast"),
        )
        .select(
            *QUERY_KEY,
            "n_services",
            "avg_pct",
            cheapest["firm"].alias("cheapest_firm"),
            cheapest["cost_pct"].alias("cheapest_pct"),
            service_label(cheapest, with_speed=True).alias("cheapest_service"),
            cheapest_fast["firm"].alias("cheapest_fast_firm"),
            cheapest_fast["cost_pct"].alias("cheapest_fast_pct"),
            service_label(cheapest_fast, with_speed=False).alias(
                "cheapest_fast_service"
            ),
        )
    )


def with_query_summaries(
    requests: DataFrame, summaries: DataFrame | SizedFrame
) -> DataFrame:
    """Join ``summarize_queries`` output to amount-banded requests; add fees, savings and target metrics."""
    cheapest_pct = col("cheapest_pct")
    amount = col("amount_usd")
    return join_lookup(
        requests, summaries, QUERY_KEY, "left", spread_by=["request_id"]
    ).withColumns(
        {
            "n_services": coalesce("n_services", lit(0)),
            "cheapest_usd": pricing.fee(cheapest_pct, amount),
            "cheapest_fast_usd": pricing.fee(col("cheapest_fast_pct"), amount),
            "savings_usd": pricing.fee(col("avg_pct") - cheapest_pct, amount),
            "meets_target": pricing.meets_target(cheapest_pct),
            "target_gap_pp": pricing.target_gap(cheapest_pct),
        }
    )


def summarize_requests(
    valid_df: DataFrame, catalog: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Return every request with its query summary; ``n_services`` is 0 if no service is eligible."""
    requests = model.with_amount_band(valid_df, "amount_usd")
    return with_query_summaries(
        requests, summarize_queries(find_eligible_services(requests, catalog, model))
    )


def build_captions(summaries: DataFrame) -> DataFrame:
    """Build display captions for requests with at least one eligible service."""
    return summaries.filter(col("n_services") > 0).select(
        "request_id",
        "cheapest_service",
        "cheapest_fast_service",
        pricing.format_percent(col("cheapest_pct")).alias("cost_text"),
        concat(pricing.format_dollars(col("cheapest_usd")), lit(" fee")).alias(
            "fee_text"
        ),
    )


def savings_by_route(summaries: DataFrame) -> DataFrame:
    """Aggregate the savings of the cheapest service relative to the average, per route and month."""
    month = trunc(col("requested_at").cast("date"), "month")
    return (
        summaries.filter(col("n_services") > 0)
        .groupBy(*ROUTE, month.alias("month_start"))
        .agg(
            count("*").alias("n_requests"),
            count_if("meets_target").alias("n_meeting_target"),
            F.sum("amount_usd").alias("sent_usd"),
            F.sum("cheapest_usd").alias("fees_usd"),
            F.sum("savings_usd").alias("savings_usd"),
        )
        .withColumn("savings_pp", 100 * col("savings_usd") / col("sent_usd"))
    )


def unserved_demand(valid_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize, by route, requests with no service or none fast enough. Does not require a model."""
    demand = valid_df.groupBy(*ROUTE, "speed").agg(
        count("*").alias("n"), F.sum("amount_usd").alias("usd")
    )
    supported_speeds = [
        when(bool_or(fits_speed(col("speed_actual"), lit(speed))), speed)
        for speed in SPEED_CHOICES
    ]
    supply = catalog.groupBy(*ROUTE).agg(
        array_compact(array(*supported_speeds)).alias("speeds")
    )
    no_route = isnull("speeds")
    too_slow = ~array_contains("speeds", col("speed"))
    return (
        demand.join(supply, list(ROUTE), "left")
        .groupBy(*ROUTE)
        .agg(
            F.sum("n").alias("n_requests"),
            F.sum(when(no_route, col("n")).otherwise(0)).alias("n_no_route"),
            F.sum(when(too_slow, col("n")).otherwise(0)).alias("n_too_slow"),
            F.sum(when(no_route | too_slow, col("usd"))).alias("unserved_usd"),
        )
        .dropna(subset="unserved_usd")
    )
