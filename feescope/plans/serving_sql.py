"""DuckDB reference queries for the serving jobs. Each request is scored at its exact amount."""

from feescope.plans.common_sql import (
    CATALOG,
    MERGED,
    PREPARED,
    SCORED_OFFERS,
    SERVICE_KEY,
    SERVICE_ORDER,
    catalog_ctes,
    extended_catalog_sql,
    prediction_ctes,
    round_sql,
    service_join_condition,
)

VALIDATE_REQUESTS = """
SELECT * REPLACE (CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS amount_usd),
    CASE WHEN source_name IS NULL OR destination_name IS NULL THEN 'missing_country'
         WHEN isnan(amount_usd) OR amount_usd NOT BETWEEN 10 AND 10000 THEN 'bad_amount'
         WHEN speed NOT IN ('any', 'same_day', 'one_hour') THEN 'bad_speed'
         WHEN top_n NOT BETWEEN 5 AND 30 THEN 'bad_top_n'
         ELSE 'valid' END AS status
FROM (
    SELECT DISTINCT request_id, source_name, destination_name, coalesce(amount_usd, 200) AS amount_usd,
        coalesce(speed, 'any') AS speed, coalesce(top_n, 10) AS top_n
    FROM requests)"""

_VALID = f"{CATALOG}, valid AS (FROM ({VALIDATE_REQUESTS}) WHERE status = 'valid')"

_MATCHES_SPEED = """(speed = 'any'
    OR (speed = 'one_hour' AND contains(speed_actual, 'Less than one hour'))
    OR (speed = 'same_day'
        AND speed_actual IN ('Less than one hour', 'Within minutes', 'Same day', 'Real time')))"""

_IS_FAST = "regexp_matches(speed_actual, 'Less than one hour|Within minutes|Real time')"

_REQUESTED_SERVICES = """
    SELECT *, ln(1 + amount_usd) AS log_send_usd
    FROM valid JOIN services USING (source_name, destination_name)"""

_RANKED = f"""{_VALID}, {prediction_ctes("priced", _REQUESTED_SERVICES)},
ranked AS (
    SELECT *, prediction / 100 * amount_usd AS fee,
        row_number() OVER (PARTITION BY request_id ORDER BY prediction, {SERVICE_ORDER}) AS rank,
        firm || ' — ' || lower(coalesce(payment_instrument, 'unk'))
            || ' → ' || lower(coalesce(pickup_method, 'unk')) AS label
    FROM priced WHERE {_MATCHES_SPEED})"""

SUMMARIES = f"""{_RANKED},
summaries AS (
    SELECT valid.*, coalesce(n, 0) AS n_services,
        best.firm AS cheapest_firm, best.prediction AS cheapest_pct, best.fee AS cheapest_usd,
        fast.firm AS cheapest_fast_firm, fast.prediction AS cheapest_fast_pct,
        fast.fee AS cheapest_fast_usd, avg_pct,
        (avg_pct - best.prediction) / 100 * valid.amount_usd AS savings_usd,
        best.label || ' (' || lower(coalesce(best.speed_actual, 'unk')) || ')' AS cheapest_service,
        fast.label AS cheapest_fast_service
    FROM valid
    LEFT JOIN (SELECT request_id, count(*) AS n, avg(prediction) AS avg_pct FROM ranked GROUP BY ALL)
        USING (request_id)
    LEFT JOIN (FROM ranked WHERE rank = 1) AS best USING (request_id)
    LEFT JOIN (FROM ranked WHERE {_IS_FAST} QUALIFY rank = min(rank) OVER (PARTITION BY request_id))
        AS fast USING (request_id))"""


def _priced_catalog_ctes(amounts_sql: str) -> str:
    input_sql = f"SELECT *, ln(1 + amount) AS log_send_usd FROM services, unnest({amounts_sql}) AS a(amount)"
    return f"{CATALOG}, {prediction_ctes('priced', input_sql)}"


def _format_decimal_sql(expr: str) -> str:
    return f"{round_sql(expr, 2)}::DECIMAL(18, 2)::VARCHAR"


PRICE_SERVICES = f"""WITH RECURSIVE {_RANKED}
SELECT request_id, corridor, firm, payment_instrument, sending_location, pickup_method, speed_actual,
    amount_usd, prediction AS pred_cost_pct, prediction / 100 * amount_usd AS pred_cost_usd,
    amount_usd - pred_cost_usd AS amount_received_usd
FROM priced"""

COMPARE_SERVICES = f"""WITH RECURSIVE {_RANKED}
SELECT request_id, rank, firm, coalesce(firm_type, 'UNK') AS type,
    coalesce(payment_instrument, 'UNK') AS pay_with, coalesce(speed_actual, 'UNK') AS speed,
    coalesce(pickup_method, 'UNK') AS pickup_as,
    prediction AS cost_pct, fee AS cost_usd, amount_usd - fee AS receive_usd,
    CASE WHEN rank = 1 THEN 'best' WHEN prediction <= 3 THEN 'low' WHEN prediction >= 8 THEN 'high'
         ELSE 'mid' END AS price_band
FROM ranked WHERE rank <= top_n"""

COMPARISON_TABLE = f"""
SELECT * REPLACE ({_format_decimal_sql("cost_pct")} || '%' AS cost_pct, '$' || {_format_decimal_sql("cost_usd")} AS cost_usd,
    '$' || {_format_decimal_sql("receive_usd")} AS receive_usd)
FROM ({COMPARE_SERVICES})"""

COMPARE_SERVICES_SUMMARY = f"""WITH RECURSIVE {SUMMARIES}
SELECT request_id, n_services, cheapest_firm, cheapest_pct, cheapest_usd,
    cheapest_fast_firm, cheapest_fast_pct, cheapest_fast_usd, avg_pct, savings_usd,
    cheapest_pct <= 3 AS meets_target, if(cheapest_pct > 3, cheapest_pct - 3, NULL) AS target_gap_pp
FROM summaries"""

SERVE_PUBLISHED_BUNDLE = f"""WITH RECURSIVE {SUMMARIES}
SELECT request_id, amount_usd, n_services, cheapest_firm, cheapest_pct, avg_pct, savings_usd
FROM summaries"""

COMPARISON_CAPTIONS = f"""WITH RECURSIVE {SUMMARIES}
SELECT request_id, cheapest_service, cheapest_fast_service, {_format_decimal_sql("cheapest_pct")} || '%' AS cost_text,
    '$' || {_format_decimal_sql("cheapest_usd")} || ' fee' AS fee_text
FROM summaries WHERE n_services > 0"""

SAVINGS_BY_ROUTE = f"""WITH RECURSIVE {SUMMARIES}
SELECT source_name, destination_name, date_trunc('month', requested_at)::DATE AS month_start,
    count(*) AS n_requests, count(*) FILTER (cheapest_pct <= 3) AS n_meeting_target,
    sum(amount_usd) AS sent_usd, sum(cheapest_usd) AS fees_usd, sum(savings_usd) AS savings_usd,
    100 * sum(savings_usd) / sum(amount_usd) AS savings_pp
FROM summaries JOIN (SELECT DISTINCT request_id, requested_at FROM requests) USING (request_id)
WHERE n_services > 0 GROUP BY ALL"""

UNSERVED_DEMAND = f"""WITH {_VALID},
checked AS (
    SELECT request_id, source_name, destination_name, amount_usd,
        count(firm) AS n_on_route, count(firm) FILTER ({_MATCHES_SPEED}) AS n_fitting
    FROM valid LEFT JOIN services USING (source_name, destination_name) GROUP BY ALL)
SELECT source_name, destination_name, count(*) AS n_requests,
    count(*) FILTER (n_on_route = 0) AS n_no_route,
    count(*) FILTER (n_on_route > 0 AND n_fitting = 0) AS n_too_slow,
    sum(amount_usd) FILTER (n_fitting = 0) AS unserved_usd
FROM checked GROUP BY ALL HAVING min(n_fitting) = 0"""

ROUTE_PRICE_BOARD = f"""WITH RECURSIVE {_priced_catalog_ctes("[200]")},
choices AS (SELECT *, {_MATCHES_SPEED} AS fits FROM priced, unnest(['any', 'same_day', 'one_hour']) AS s(speed))
SELECT source_name, destination_name, speed, count(*) FILTER (fits) AS n_services,
    first(firm ORDER BY prediction, {SERVICE_ORDER}) FILTER (fits) AS cheapest_firm,
    min(prediction) FILTER (fits) AS cheapest_pct, avg(prediction) FILTER (fits) AS avg_pct,
    max(prediction) FILTER (fits) AS dearest_pct, cheapest_pct <= 3 AS meets_target
FROM choices GROUP BY source_name, destination_name, speed"""

AMOUNT_REGRESSIVITY = f"""WITH RECURSIVE {_priced_catalog_ctes("[200, 500]")},
pairs AS (
    SELECT * EXCLUDE (amount, log_send_usd, prediction),
        arg_min(prediction, amount) AS small, arg_max(prediction, amount) AS large
    FROM priced GROUP BY ALL)
SELECT source_name, destination_name, count(*) AS n_services,
    count(*) FILTER (small > large) AS n_regressive, avg(small) AS avg_pct_200, avg(large) AS avg_pct_500,
    min(small) AS cheapest_pct_200, min(large) AS cheapest_pct_500,
    if(avg(large) > 0, avg(small) / avg(large), NULL) AS cost_ratio
FROM pairs GROUP BY ALL"""

CHEAPEST_FIRM_BY_AMOUNT = f"""WITH RECURSIVE {_priced_catalog_ctes("range(50, 10001, 50)")},
winners AS (
    FROM priced QUALIFY row_number() OVER (
        PARTITION BY source_name, destination_name, amount ORDER BY prediction, {SERVICE_ORDER}) = 1),
runs AS (
    SELECT *, amount - 50 * row_number() OVER (
        PARTITION BY source_name, destination_name, firm ORDER BY amount) AS run
    FROM winners)
SELECT source_name, destination_name, min(amount)::INT AS amount_from, max(amount)::INT AS amount_to, firm,
    arg_min(prediction, amount) AS pct_from, arg_max(prediction, amount) AS pct_to
FROM runs GROUP BY source_name, destination_name, firm, run"""

SPEED_PREMIUM_BY_COMPETITION = f"""WITH RECURSIVE {_priced_catalog_ctes("[200]")},
corridors AS (
    SELECT corridor, corridor_firm_count, min(prediction) AS cheapest,
        min(prediction) FILTER ({_IS_FAST}) - min(prediction) AS premium
    FROM priced WHERE corridor IS NOT NULL GROUP BY ALL)
SELECT corridor_firm_count, count(*) AS n_corridors, count(premium) AS n_with_fast,
    count(*) FILTER (premium = 0) AS n_fast_is_cheapest,
    avg(cheapest) AS avg_cheapest_pct, avg(premium) AS avg_premium_pp
FROM corridors GROUP BY ALL"""

_SERVING_AND_TRAINING_INPUTS = """
    SELECT * REPLACE (if(serving, corridor_firm_count, training_count) AS corridor_firm_count),
        services.corridor_firm_count AS serving_count, ln(201) AS log_send_usd
    FROM services JOIN trained USING (corridor), unnest([true, false]) AS side(serving)"""

COMPETITION_FEATURE_SKEW = f"""WITH RECURSIVE {PREPARED}, {CATALOG},
trained AS (
    SELECT corridor, max(period) AS training_period, arg_max(corridor_firm_count, period) AS training_count
    FROM prepared GROUP BY corridor),
{prediction_ctes("priced", _SERVING_AND_TRAINING_INPUTS)}
SELECT corridor, count(*) FILTER (serving) AS n_services, serving_count, training_period, training_count,
    serving_count <> training_count AS differs, avg(prediction) FILTER (serving) AS serving_avg_pct,
    avg(prediction) FILTER (NOT serving) AS training_avg_pct
FROM priced GROUP BY ALL"""

PREDICT_FAIR_PRICE = f"""WITH RECURSIVE {SCORED_OFFERS}
SELECT offer_id, corridor, firm, send_amount, corridor_firm_count,
    if(send_amount > -1, {round_sql("prediction", 2)}, NULL) AS predicted_total_cost_pct
FROM scored_offers"""

_RANKED_PRICES = """prediction AS cost_pct, fee AS cost_usd, amount_usd - fee AS receive_usd,
    CASE WHEN rank = 1 THEN 'best' WHEN prediction <= 3 THEN 'low'
         WHEN prediction >= 8 THEN 'high' ELSE 'mid' END AS price_band"""

RANK_PUBLISHED_SERVICES = f"""WITH RECURSIVE {_RANKED}
SELECT request_id, rank, {SERVICE_KEY}, firm_type, speed_actual, {_RANKED_PRICES}
FROM ranked WHERE rank <= top_n"""

REFRESH_PUBLISH_AND_SERVE = f"""WITH RECURSIVE {MERGED},
{catalog_ctes("was", "quotes")}, {catalog_ctes("surveyed", "merged")},
services AS ({extended_catalog_sql("surveyed")}) {_RANKED.removeprefix(CATALOG)}
SELECT request_id, rank, {SERVICE_KEY}, firm_type, speed_actual, origin,
    NOT EXISTS (FROM was WHERE {service_join_condition("was", "ranked")}) AS newly_listed, {_RANKED_PRICES}
FROM ranked WHERE rank <= top_n"""
