"""DuckDB SQL reference queries for the catalog jobs."""

from feescope.plans.common_sql import (
    CATALOG,
    DESCRIPTION_COLUMNS,
    MERGED,
    SERVICE_KEY,
    catalog_ctes,
    extended_catalog_sql,
    service_join_condition,
)

BUILD_SERVICE_CATALOG = f"WITH {CATALOG} SELECT * FROM services"

REFRESH_SERVICE_CATALOG = f"""WITH {MERGED}, {catalog_ctes("was", "quotes")}, {catalog_ctes("is_now", "merged")}
SELECT *, 'unchanged' AS outcome FROM (FROM is_now INTERSECT FROM was)
UNION ALL
SELECT *, if(EXISTS (FROM was WHERE {service_join_condition("was", "fresh")}), 'changed', 'added')
FROM (FROM is_now EXCEPT FROM was) AS fresh
UNION ALL
SELECT *, 'removed' FROM was WHERE NOT EXISTS (FROM is_now WHERE {service_join_condition("was", "is_now")})"""

EXTEND_CATALOG_WITH_OFFERS = f"WITH {CATALOG} {extended_catalog_sql('services')}"

RECENT_PERIODS = """
SELECT period, count(*) AS n_quotes FROM quotes WHERE period IS NOT NULL
GROUP BY period ORDER BY period DESC LIMIT 8"""

RECENT_WINDOW_SUMMARY = f"""
SELECT min(period) AS first_period, max(period) AS last_period, count(*) AS n_periods,
    coalesce(sum(n_quotes), 0)::BIGINT AS n_quotes
FROM ({RECENT_PERIODS})"""

LATEST_SERVICE_QUOTE = f"""
SELECT quote_id, period, {DESCRIPTION_COLUMNS} FROM quotes SEMI JOIN ({RECENT_PERIODS}) USING (period)
QUALIFY row_number() OVER (PARTITION BY {SERVICE_KEY} ORDER BY period DESC, quote_id) = 1"""

LATEST_COMPETITION = f"WITH {CATALOG} SELECT corridor, n_firms AS corridor_firm_count FROM services_firms"

CATALOG_COVERAGE = f"""WITH {CATALOG}
SELECT count(*) AS n_services, count(DISTINCT source_name) AS n_sources,
    count(DISTINCT destination_name) AS n_destinations, count(DISTINCT corridor) AS n_corridors,
    count(DISTINCT firm) AS n_firms
FROM services"""

SOURCE_COUNTRIES = f"""WITH {CATALOG}
SELECT DISTINCT source_name, dense_rank() OVER (ORDER BY source_name) AS source_position FROM services"""

REACHABLE_DESTINATIONS = f"""WITH {CATALOG}
SELECT source_name, destination_name, dense_rank() OVER (ORDER BY source_name) AS source_position,
    row_number() OVER (PARTITION BY source_name ORDER BY destination_name) AS destination_position,
    count(*) AS n_services
FROM services GROUP BY source_name, destination_name"""

CATALOG_BACKFILL = f"""
WITH periods AS (SELECT DISTINCT period FROM quotes WHERE period IS NOT NULL),
windows AS (
    SELECT later.period AS as_of_period, earlier.period
    FROM periods AS later JOIN periods AS earlier ON earlier.period <= later.period
    QUALIFY row_number() OVER (PARTITION BY later.period ORDER BY earlier.period DESC) <= 8),
chosen AS (
    SELECT * FROM quotes JOIN windows USING (period)
    QUALIFY row_number() OVER (
        PARTITION BY as_of_period, {SERVICE_KEY} ORDER BY period DESC, quote_id) = 1)
SELECT as_of_period, source_name, count(*) AS n_services, count(DISTINCT firm) AS n_firms,
    count(DISTINCT destination_name) AS n_destinations, count(*) FILTER (period = as_of_period) AS n_fresh
FROM chosen WHERE source_name IS NOT NULL AND destination_name IS NOT NULL AND firm IS NOT NULL
GROUP BY as_of_period, source_name"""

DEFUNCT_FIRMS = f"""
WITH known AS (FROM quotes WHERE corridor IS NOT NULL AND firm IS NOT NULL AND period IS NOT NULL),
recent AS (FROM known WHERE period IN (SELECT period FROM ({RECENT_PERIODS})))
SELECT corridor, firm, min(period) AS first_period, max(period) AS last_period, count(*) AS n_quotes,
    firm IN (SELECT firm FROM recent) AS active_elsewhere,
    corridor IN (SELECT corridor FROM recent) AS corridor_active
FROM known ANTI JOIN recent USING (corridor, firm) GROUP BY corridor, firm"""
