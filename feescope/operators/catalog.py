"""Build and maintain the service catalog, which holds the latest quote for each recently quoted service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from feescope.operators.joins import join_lookup, equi_join
from feescope.operators.ordering import (
    get_max_row_per_key,
    latest_then_lowest_id_order,
    with_row_number,
)
from feescope.schema import (
    CATALOG_COLUMNS,
    ROUTE,
    SERVICE,
    SERVICE_DESCRIPTION,
    select_required,
)
from feescope.workspace import SizedFrame, materialize, materialize_with_size

# Lookback window in quarters. A service is considered available if it was quoted within it.
RECENT_PERIODS = 8

# Fallback firm count for corridors with no quotes in the latest quarter.
DEFAULT_FIRM_COUNT = 5

QUOTE_COLUMNS = ("quote_id", "period", *SERVICE_DESCRIPTION)


def recent_periods(quotes: DataFrame, n_periods: int = RECENT_PERIODS) -> DataFrame:
    """Return the latest periods that have quotes, newest first, with their quote counts."""
    periods = select_required(quotes, ["period"], "quotes").dropna().groupBy("period")
    return (
        periods.agg(count("*").alias("n_quotes"))
        .orderBy(desc("period"))
        .limit(n_periods)
    )


def collect_recent_periods(
    quotes: DataFrame, n_periods: int = RECENT_PERIODS
) -> list[str]:
    """Collect ``recent_periods`` as a list. Unlike a join, filtering on it prunes files and row groups."""
    return [row.period for row in recent_periods(quotes, n_periods).collect()]


def window_summary(quotes: DataFrame, n_periods: int = RECENT_PERIODS) -> DataFrame:
    """Return the range of recent periods and their total quote count."""
    return recent_periods(quotes, n_periods).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        count("*").alias("n_periods"),
        coalesce(F.sum("n_quotes"), lit(0)).alias("n_quotes"),
    )


def filter_by_periods(quotes: DataFrame, periods: list[str]) -> DataFrame:
    return quotes.filter(col("period").isin(periods))


def latest_service_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each service, breaking ties by lowest id."""
    quotes = select_required(quotes, QUOTE_COLUMNS, "quotes")
    return get_max_row_per_key(
        quotes, SERVICE, latest_then_lowest_id_order("period", "quote_id")
    )


def latest_competition(
    quotes: DataFrame, periods: list[str] | None = None
) -> DataFrame:
    """Count distinct firms per corridor in the table's latest period, without validating costs."""
    periods = collect_recent_periods(quotes, 1) if periods is None else periods
    corridors = (
        filter_by_periods(quotes, periods[:1])
        .dropna(subset="corridor")
        .groupBy("corridor")
    )
    return corridors.agg(count_distinct("firm").alias("corridor_firm_count"))


def with_competition(
    df: DataFrame, competition: DataFrame | SizedFrame, id_col: str
) -> DataFrame:
    """Add each corridor's firm count from ``latest_competition``, falling back to the default."""
    joined = join_lookup(df, competition, ["corridor"], "left", spread_by=[id_col])
    return joined.fillna({"corridor_firm_count": DEFAULT_FIRM_COUNT})


def drop_incomplete_services(services: DataFrame) -> DataFrame:
    """Drop services with a null country name or firm, since senders cannot look them up."""
    return services.dropna(subset=[*ROUTE, "firm"])


def build_catalog_rows(
    latest_quotes: DataFrame, competition: DataFrame | SizedFrame
) -> DataFrame:
    """Build catalog rows from ``latest_service_quotes`` and ``latest_competition``."""
    services = with_competition(
        drop_incomplete_services(latest_quotes), competition, "quote_id"
    )
    return services.select(*CATALOG_COLUMNS)


def build_catalog(quotes: DataFrame, n_periods: int = RECENT_PERIODS) -> DataFrame:
    """Build the catalog from raw ``quotes``, excluding any service whose latest quote is incomplete."""
    quotes = select_required(quotes, QUOTE_COLUMNS, "quotes")
    periods = collect_recent_periods(quotes, n_periods)
    latest_quotes = latest_service_quotes(filter_by_periods(quotes, periods))
    return build_catalog_rows(latest_quotes, latest_competition(quotes, periods))


def coverage(catalog: DataFrame) -> DataFrame:
    """Return exact counts of services, countries, corridors and firms."""
    return catalog.agg(
        count("*").alias("n_services"),
        count_distinct("source_name").alias("n_sources"),
        count_distinct("destination_name").alias("n_destinations"),
        count_distinct("corridor").alias("n_corridors"),
        count_distinct("firm").alias("n_firms"),
    )


def source_countries(catalog: DataFrame) -> DataFrame:
    """Return the distinct source countries with their menu positions."""
    sources = catalog.select("source_name").distinct()
    return with_row_number(sources, [], ["source_name"], "source_position")


def reachable_destinations(catalog: DataFrame) -> DataFrame:
    """Return each served route with its positions in the source and destination menus."""
    routes = catalog.groupBy(*ROUTE).agg(count("*").alias("n_services"))
    routes = with_row_number(
        routes, ["source_name"], ["destination_name"], "destination_position"
    )
    return join_lookup(
        routes,
        source_countries(routes),
        ["source_name"],
        spread_by=["destination_name"],
    ).select(*ROUTE, "source_position", "destination_position", "n_services")


def compare_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two catalogs, returning each service's ``outcome``. Removed services keep their old values."""

    def to_key_value(catalog: DataFrame, value_col: str) -> DataFrame:
        return catalog.select(
            struct(*SERVICE).alias("key"), struct(*CATALOG_COLUMNS).alias(value_col)
        )

    # Struct equality is field-wise and null-safe, for both the join key and the values.
    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    return materialize(
        to_key_value(old, "old")
        .join(to_key_value(new, "new"), "key", "full")
        .select(coalesce("new", "old").alias("service"), outcome.alias("outcome"))
        .select("service.*", "outcome")
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Build the updated catalog from the output of ``compare_catalogs``."""
    return changes.filter(col("outcome") != "removed").select(*CATALOG_COLUMNS)


def latest_offers(offers: DataFrame) -> DataFrame:
    """Return the most recently seen offer for each service, breaking ties by lowest id."""
    offers = select_required(
        offers, ("offer_id", "seen_at", "origin", *SERVICE_DESCRIPTION), "offers"
    )
    return get_max_row_per_key(
        offers, SERVICE, latest_then_lowest_id_order("seen_at", "offer_id")
    )


def extend_with_offers(
    surveyed: DataFrame, offers: DataFrame, competition: DataFrame
) -> DataFrame:
    """Append services found only in ``latest_offers``. Surveyed services are never updated."""
    existing = surveyed.withColumns(
        {"origin": lit("survey"), "offer_id": lit(None).cast("long")}
    )
    unmatched = equi_join(
        drop_incomplete_services(offers),
        surveyed,
        SERVICE,
        "left_anti",
        nulls_match=True,
    )
    return existing.unionByName(
        with_competition(unmatched, competition, "offer_id").select(*existing.columns)
    )


def surveyed_services(catalog: DataFrame) -> DataFrame:
    """Return the catalog without the rows and columns added by ``extend_with_offers``."""
    surveyed = (
        catalog.filter(isnull("offer_id")) if "offer_id" in catalog.columns else catalog
    )
    return surveyed.select(*CATALOG_COLUMNS)


def mark_newly_listed(catalog: DataFrame, previous_catalog: DataFrame) -> DataFrame:
    """Add a ``newly_listed`` flag that is true for services missing from ``previous_catalog``."""
    existing = previous_catalog.select(*SERVICE, lit(False).alias("newly_listed"))
    return equi_join(catalog, existing, SERVICE, "left", nulls_match=True).fillna(
        {"newly_listed": True}
    )


def backfill(quotes: DataFrame, n_periods: int = RECENT_PERIODS) -> DataFrame:
    """Compute point-in-time catalog coverage per source country for every quarter.

    Historical catalogs are not rebuilt. A quote stays valid until its service is quoted again or its
    quarter leaves the lookback window, so it counts towards at most ``n_periods`` snapshots.
    """
    quotes = select_required(quotes, ("quote_id", "period", *SERVICE, *ROUTE), "quotes")
    quotes = quotes.dropna(subset="period")
    calendar = materialize_with_size(
        with_row_number(quotes.select("period").distinct(), [], ["period"], "quarter")
    )
    deduplicated = get_max_row_per_key(
        quotes, (*SERVICE, "period"), bitwise_not("quote_id")
    )
    quote_quarter = col("quarter")
    next_quote_quarter = lead(quote_quarter).over(
        Window.partitionBy(*SERVICE).orderBy(quote_quarter)
    )
    validity_ranges = join_lookup(
        deduplicated, calendar, ["period"], spread_by=["quote_id"]
    ).withColumn(
        "last_quarter", least(next_quote_quarter, quote_quarter + n_periods) - 1
    )
    listings = drop_incomplete_services(validity_ranges).select(
        "quote_id",
        "firm",
        *ROUTE,
        posexplode(sequence(quote_quarter, "last_quarter")).alias("age", "quarter"),
    )
    return (
        join_lookup(listings, calendar, ["quarter"], spread_by=["quote_id"])
        .groupBy(col("period").alias("as_of_period"), "source_name")
        .agg(
            count("*").alias("n_services"),
            count_distinct("firm").alias("n_firms"),
            count_distinct("destination_name").alias("n_destinations"),
            count_if(col("age") == 0).alias("n_fresh"),
        )
    )


def defunct_firms(quotes: DataFrame, n_periods: int = RECENT_PERIODS) -> DataFrame:
    """Return firm-corridor pairs with no recent quotes, flagging firms and corridors that remain active."""
    quotes = select_required(quotes, ("corridor", "firm", "period"), "quotes")
    # Pre-aggregate by period so the full scan uses a hash aggregate; min on strings requires a sort.
    quarterly_counts = quotes.dropna().groupBy("corridor", "firm", "period").count()
    activity = materialize(
        quarterly_counts.groupBy("corridor", "firm").agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.sum("count").alias("n_quotes"),
        )
    )
    is_recent = col("last_period").isin(collect_recent_periods(quotes, n_periods))
    inactive = activity.filter(~is_recent)
    flags = {"firm": "active_elsewhere", "corridor": "corridor_active"}
    for key, flag in flags.items():
        active = (
            activity.filter(is_recent).select(key, lit(True).alias(flag)).distinct()
        )
        inactive = join_lookup(
            inactive, active, [key], "left", spread_by=["corridor", "firm"]
        )
    return inactive.fillna(False).select(*activity.columns, *flags.values())
