"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from feescope.plans.catalog_sql import BUILD_SERVICE_CATALOG
from feescope.plans.common_sql import (
    CLEAN,
    MERGED,
    SCORED_OFFERS,
    parse_number_sql,
    round_sql,
)
from feescope.plans.serving_sql import SUMMARIES, VALIDATE_REQUESTS

STREAM_SERVICE_CATALOG = BUILD_SERVICE_CATALOG

STREAM_CORRIDOR_COMPETITION = f"""WITH {CLEAN}
SELECT corridor, period, count(*) AS n_quotes, count(DISTINCT firm) AS corridor_firm_count,
    sum(count(*)) OVER (PARTITION BY corridor) >= 20 AS eligible
FROM clean WHERE corridor IS NOT NULL AND period IS NOT NULL GROUP BY corridor, period"""

STREAM_RELEASE_COSTS = f"""WITH {MERGED}
SELECT period, coalesce(destination_region, 'UNK') AS destination_region, count(*) AS n_quotes,
    count(update_id) AS n_from_release, avg(cost) AS mean_cost_pct
FROM (SELECT *, {parse_number_sql("total_cost_raw")} AS cost FROM merged)
WHERE period IS NOT NULL AND cost BETWEEN 0 AND 50 GROUP BY 1, 2"""

STREAM_COMPARE_REQUESTS = f"""WITH RECURSIVE {SUMMARIES}
SELECT request_id, checked.status, n_services, cheapest_firm, cheapest_pct, cheapest_usd, savings_usd
FROM ({VALIDATE_REQUESTS}) AS checked LEFT JOIN summaries USING (request_id)"""

STREAM_OVERPRICED_OFFERS = f"""WITH RECURSIVE {SCORED_OFFERS}
SELECT offer_id, origin, corridor, firm, {round_sql("total_cost_pct", 2)} AS actual_cost_pct,
    {round_sql("prediction", 2)} AS predicted_fair_cost_pct
FROM scored_offers
WHERE total_cost_pct BETWEEN 0 AND 50 AND send_amount > -1
    AND actual_cost_pct > predicted_fair_cost_pct * 1.25"""

STREAM_RESIDUAL_MONITOR = f"""WITH RECURSIVE {SCORED_OFFERS}
SELECT date_trunc('week', seen_at)::DATE AS week_start,
    coalesce(destination_region, 'UNK') AS destination_region, count(*) AS n_offers,
    avg(total_cost_pct - prediction) AS mean_residual, sqrt(avg((total_cost_pct - prediction) ** 2)) AS rmse
FROM scored_offers WHERE total_cost_pct BETWEEN 0 AND 50 AND send_amount > -1 GROUP BY 1, 2"""
