"""DuckDB reference queries for the audit jobs."""

from feescope.plans.common_sql import SCORED, round_sql

FAIRNESS_AUDIT = f"""WITH RECURSIVE {SCORED}
SELECT destination_region, {round_sql("avg(residual)", 3)} AS mean_residual,
    {round_sql("median(residual)", 3)} AS median_residual,
    {round_sql("stddev_samp(residual)", 3)} AS std_residual, count(*) AS n_quotes
FROM residuals GROUP BY destination_region"""

RESIDUAL_BOX_STATS = f"""WITH RECURSIVE {SCORED},
boxes AS (
    SELECT destination_region, quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.5) AS q2,
        quantile_cont(residual, 0.75) AS q3
    FROM residuals GROUP BY destination_region)
SELECT destination_region, count(*) AS n_quotes,
    least(q1, min(residual) FILTER (residual >= q1 - 1.5 * (q3 - q1))) AS whisker_low, q1, q2, q3,
    greatest(q3, max(residual) FILTER (residual <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM residuals JOIN boxes USING (destination_region) GROUP BY destination_region, q1, q2, q3"""

FAIRNESS_BY_INCOME = f"""WITH RECURSIVE {SCORED}
SELECT destination_income, destination_region, count(*) AS n_quotes,
    count(DISTINCT corridor) AS n_corridors, avg(total_cost_pct) AS mean_cost_pct,
    avg(residual) AS mean_residual, stddev_samp(residual) / sqrt(count(*)) AS std_error,
    mean_residual > 1.96 * std_error AS pays_premium
FROM residuals GROUP BY destination_income, ROLLUP (destination_region)"""

CORRIDOR_PREMIUM_RANKING = f"""WITH RECURSIVE {SCORED},
quarterly AS (
    SELECT *, avg(residual) OVER (PARTITION BY destination_region, corridor, period) AS period_mean
    FROM residuals)
SELECT destination_region, corridor, count(*) AS n_quotes, avg(residual) AS mean_residual,
    count(DISTINCT period) AS n_periods,
    count(DISTINCT period) FILTER (period_mean > 0) AS n_periods_above,
    row_number() OVER (
        PARTITION BY destination_region ORDER BY round(avg(residual), 9) DESC, corridor) AS rank
FROM quarterly GROUP BY destination_region, corridor"""

PREDICTION_REPORT = f"""WITH RECURSIVE {SCORED}
SELECT quote_id, corridor, firm, firm_type, payment_instrument, speed_actual, send_amount,
    destination_region, total_cost_pct AS actual_cost_pct, {round_sql("prediction", 3)} AS pred_cost_pct,
    {round_sql("actual_cost_pct - pred_cost_pct", 3)} AS residual
FROM scored"""

FAIR_PRICE_EXAMPLES = f"""WITH RECURSIVE {SCORED}
SELECT corridor, quote_id, firm_type, payment_instrument, pickup_method, speed_actual, send_amount,
    {round_sql("prediction", 2)} AS predicted_fair_cost_pct
FROM scored WHERE is_test QUALIFY quote_id = min(quote_id) OVER (PARTITION BY corridor)
ORDER BY corridor LIMIT 15"""

FLAG_OVERPRICED_QUOTES = f"""WITH RECURSIVE {SCORED}
SELECT quote_id, corridor, firm, firm_type, payment_instrument, speed_actual, pickup_method, send_amount,
    {round_sql("total_cost_pct", 2)} AS actual_cost_pct,
    {round_sql("prediction", 2)} AS predicted_fair_cost_pct,
    actual_cost_pct > predicted_fair_cost_pct * 1.25 AS flagged_overpriced
FROM scored"""

OVERPRICED_EXAMPLES = (
    f"{FLAG_OVERPRICED_QUOTES} WHERE is_test ORDER BY quote_id LIMIT 15"
)

OVERPRICED_FIRMS = f"""
SELECT firm, count(*) AS n_quotes, count(*) FILTER (flagged_overpriced) AS n_flagged,
    n_flagged / n_quotes AS flagged_share, count(DISTINCT corridor) AS n_corridors,
    count(DISTINCT corridor) FILTER (flagged_overpriced) AS n_corridors_flagged,
    avg(actual_cost_pct - predicted_fair_cost_pct) FILTER (flagged_overpriced) AS mean_excess_pp
FROM ({FLAG_OVERPRICED_QUOTES}) WHERE firm IS NOT NULL GROUP BY firm"""

RECOMMENDATION_REGRET = f"""WITH RECURSIVE {SCORED},
contests AS (
    SELECT corridor, first(total_cost_pct ORDER BY prediction, quote_id) - min(total_cost_pct) AS regret
    FROM scored GROUP BY corridor, period, coalesce(send_amount, 200) HAVING count(*) >= 2)
SELECT corridor, count(*) AS n_contests, count(*) FILTER (regret = 0) AS n_hits,
    avg(regret) AS mean_regret_pp, max(regret) AS max_regret_pp
FROM contests GROUP BY corridor"""

REGRESSION_METRICS = f"""WITH RECURSIVE {SCORED},
sides AS (
    SELECT side, count(residual) AS n, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
        1 - avg(residual ** 2) / nullif(var_pop(total_cost_pct), 0) AS r2,
        sqrt(avg((total_cost_pct - (SELECT avg(total_cost_pct) FROM scored WHERE NOT is_test)) ** 2))
            AS naive_rmse
    FROM (VALUES (true), (false)) AS split(side) LEFT JOIN residuals ON side = is_test GROUP BY side)
SELECT train.n AS n_train, test.n AS n_test, train.rmse AS rmse_train, test.rmse AS rmse_test,
    test.mae AS mae_test, train.r2 AS r2_train, test.r2 AS r2_test, test.naive_rmse AS naive_rmse_test
FROM sides AS train, sides AS test WHERE test.side AND NOT train.side"""

MODEL_ERROR_BY_PERIOD = f"""WITH RECURSIVE {SCORED}
SELECT period, count(*) AS n_quotes, avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS rmse,
    avg(abs(residual)) AS mae, 1 - avg(residual ** 2) / nullif(var_pop(total_cost_pct), 0) AS r2
FROM residuals GROUP BY ROLLUP (period) HAVING count(*) > 0"""

BOOSTING_ERROR_CURVE = f"""WITH RECURSIVE {SCORED},
stages AS (
    SELECT case_no, tree_id, sum(leaf_value) OVER (PARTITION BY case_no ORDER BY tree_id) AS so_far
    FROM scored_walk JOIN scored_nodes USING (tree_id, node_no) WHERE feature_name IS NULL),
errors AS (SELECT tree_id, total_cost_pct - so_far AS miss FROM stages JOIN scored_rows USING (case_no))
SELECT tree_id, row_number() OVER (ORDER BY tree_id) AS n_trees, count(miss) AS n_quotes,
    sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM model_trees LEFT JOIN errors USING (tree_id) GROUP BY tree_id"""
