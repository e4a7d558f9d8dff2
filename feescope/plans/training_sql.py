"""DuckDB reference query for the naive baseline, the only training job that does not fit a model."""

from feescope.plans.common_sql import PREPARED

NAIVE_BASELINE = f"""WITH {PREPARED},
train AS (SELECT avg(total_cost_pct) AS train_mean_pct FROM prepared WHERE NOT is_test)
SELECT train_mean_pct, count(quote_id) AS n_test,
    sqrt(avg((total_cost_pct - train_mean_pct) ** 2)) AS naive_rmse_test
FROM train LEFT JOIN prepared ON is_test GROUP BY train_mean_pct"""
