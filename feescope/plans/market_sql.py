"""DuckDB SQL reference queries for the market jobs."""

from feescope.plans.common_sql import (
    CLEAN,
    PREPARED,
    SERVICE_KEY,
    unpivot_categoricals_sql,
    parse_number_sql,
    service_join_condition,
)

COST_BY_CATEGORY = f"""WITH {PREPARED}
SELECT input_column, category_level, count(*) AS n_quotes, avg(total_cost_pct) AS mean_cost_pct,
    median(total_cost_pct) AS median_cost_pct,
    count(*) FILTER (total_cost_pct <= 3) AS n_low, count(*) FILTER (total_cost_pct >= 8) AS n_high
FROM ({unpivot_categoricals_sql("prepared")}) GROUP BY ALL"""

CHANNEL_COST_RANKING = f"""WITH {PREPARED}
SELECT corridor, payment_instrument, sending_location, pickup_method, count(*) AS n_quotes,
    count(DISTINCT firm) AS n_firms, median(total_cost_pct) AS median_cost_pct,
    rank() OVER (PARTITION BY corridor ORDER BY round(median(total_cost_pct), 6)) AS rank
FROM prepared GROUP BY corridor, payment_instrument, sending_location, pickup_method"""

TARGET_PROGRESS = f"""WITH {CLEAN}
SELECT period, region AS destination_region, count(*) AS n_quotes,
    count(*) FILTER (total_cost_pct <= 3) AS n_meeting, avg(total_cost_pct) AS mean_cost_pct,
    count(DISTINCT corridor) AS n_corridors,
    count(DISTINCT corridor) FILTER (total_cost_pct <= 3) AS n_corridors_meeting
FROM (SELECT *, coalesce(destination_region, 'UNK') AS region FROM clean WHERE period IS NOT NULL)
GROUP BY period, ROLLUP (region)"""

CORRIDOR_COMPETITION = f"""WITH {CLEAN},
quarters AS (
    SELECT corridor, period, list_distinct(list(firm)) AS firms, avg(total_cost_pct) AS mean_cost_pct
    FROM clean WHERE corridor IS NOT NULL AND period IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, lag(period) OVER timeline AS previous_period, lag(firms) OVER timeline AS earlier
    FROM quarters WINDOW timeline AS (PARTITION BY corridor ORDER BY period))
SELECT corridor, period, len(firms) AS corridor_firm_count, mean_cost_pct, previous_period,
    if(earlier IS NULL, NULL, len([f FOR f IN firms IF NOT list_contains(earlier, f)])) AS n_entered,
    len([f FOR f IN earlier IF NOT list_contains(firms, f)]) AS n_left
FROM steps"""

CHEAPEST_FIRM_TURNOVER = f"""WITH {PREPARED},
winners AS (
    SELECT corridor, period, first(firm ORDER BY total_cost_pct, firm) AS winner
    FROM prepared WHERE firm IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, winner <> lag(winner) OVER timeline AS changed,
        row_number() OVER timeline - row_number() OVER (PARTITION BY corridor, winner ORDER BY period) AS run
    FROM winners WINDOW timeline AS (PARTITION BY corridor ORDER BY period))
SELECT corridor, count(*) AS n_periods, count(DISTINCT winner) AS n_winners,
    count(*) FILTER (changed) AS n_changes, max(run_length) AS longest_run,
    arg_max(winner, period) AS latest_winner
FROM (SELECT *, count(*) OVER (PARTITION BY corridor, winner, run) AS run_length FROM steps)
GROUP BY corridor"""

_BACKFITTING_CTES = ",".join(
    f"""
corridors_{iteration} AS MATERIALIZED (
    SELECT corridor, avg(total_cost_pct - m - effect) AS effect
    FROM named JOIN firms_{iteration - 1} USING (firm) GROUP BY corridor),
firms_{iteration} AS MATERIALIZED (
    SELECT firm, avg(total_cost_pct - m - effect) AS effect
    FROM named JOIN corridors_{iteration} USING (corridor) GROUP BY firm)"""
    for iteration in range(1, 11)
)
FIRM_PRICE_EFFECTS = f"""WITH {PREPARED},
named AS MATERIALIZED (SELECT *, avg(total_cost_pct) OVER () AS m FROM prepared WHERE firm IS NOT NULL),
firms_0 AS (SELECT DISTINCT firm, 0 AS effect FROM named), {_BACKFITTING_CTES}
SELECT firm, count(*) AS n_quotes, count(DISTINCT corridor) AS n_corridors,
    avg(total_cost_pct) AS mean_cost_pct, any_value(m + effect) AS adjusted_cost_pct
FROM named JOIN firms_10 USING (firm) GROUP BY firm"""

OFFER_VS_SURVEY = f"""WITH {CLEAN},
offered AS (
    SELECT DISTINCT *, year(seen_at) || '_' || quarter(seen_at) || 'Q' AS offer_period,
        {parse_number_sql("total_cost_raw")} AS offer_cost_pct
    FROM offers WHERE offer_cost_pct BETWEEN 0 AND 50),
quoted AS (
    SELECT {SERVICE_KEY}, period, count(*) AS n,
        min(total_cost_pct) AS low, avg(total_cost_pct) AS mean, max(total_cost_pct) AS high
    FROM clean GROUP BY ALL)
SELECT offer_id, origin, offer_period, offer_cost_pct, period AS survey_period,
    coalesce(n, 0) AS n_survey_quotes, low AS survey_min_pct, mean AS survey_mean_pct,
    high AS survey_max_pct, offer_cost_pct > high AS above_survey
FROM offered LEFT JOIN quoted ON {service_join_condition("offered", "quoted")} AND period <= offer_period
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY period DESC) = 1"""
