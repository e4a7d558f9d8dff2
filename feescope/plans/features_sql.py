"""DuckDB SQL reference queries for the feature jobs."""

from feescope.plans.common_sql import OFFER_INPUTS, PREPARED, unpivot_categoricals_sql


def _feature_entries_sql(source: str, id_col: str) -> str:
    return f"""
    SELECT {id_col}, 'log_send_usd' AS feature_name, log_send_usd AS feature_value FROM {source}
    UNION ALL SELECT {id_col}, 'corridor_firm_count', corridor_firm_count FROM {source}
    UNION ALL SELECT {id_col}, input_column || '_' || category_level, 1 FROM ({unpivot_categoricals_sql(source)})"""


_ENCODING = f"""{PREPARED},
levels AS (
    SELECT input_column, column_position, category_level, count(*) AS n_quotes,
        category_level = min(category_level) OVER (PARTITION BY input_column) AS is_baseline
    FROM ({unpivot_categoricals_sql("prepared")}) GROUP BY 1, 2, 3),
features AS (
    SELECT input_column || '_' || category_level AS feature_name, input_column, category_level,
        CASE WHEN NOT is_baseline THEN 1 + row_number() OVER (
            PARTITION BY is_baseline ORDER BY column_position, category_level) END::INT AS feature_index,
        n_quotes
    FROM levels
    UNION ALL SELECT 'log_send_usd', 'log_send_usd', NULL, 0, count(*) FROM prepared
    UNION ALL SELECT 'corridor_firm_count', 'corridor_firm_count', NULL, 1, count(*) FROM prepared),
entries AS ({_feature_entries_sql("prepared", "quote_id")})"""

FEATURE_SCHEMA = f"WITH {_ENCODING} SELECT * FROM features"

DESIGN_MATRIX = f"""WITH {_ENCODING}
SELECT quote_id, feature_index, feature_name, feature_value
FROM entries JOIN features USING (feature_name) WHERE feature_index IS NOT NULL"""

ALIGN_FEATURES = f"""WITH {OFFER_INPUTS}
SELECT offer_id, feature_index::INT AS feature_index, feature_name, feature_value
FROM ({_feature_entries_sql("offer_inputs", "offer_id")}) JOIN model_features USING (feature_name)"""

FEATURE_CORRELATION = f"""WITH {_ENCODING},
dense AS (
    SELECT feature_name, coalesce(feature_value, 0) AS x, total_cost_pct AS y
    FROM (SELECT * FROM prepared, features WHERE feature_index IS NOT NULL)
    LEFT JOIN entries USING (quote_id, feature_name)),
correlations AS (
    SELECT feature_name, corr(x, y) AS correlation, abs(correlation) AS abs_corr
    FROM dense GROUP BY feature_name HAVING min(x) < max(x) AND min(y) < max(y))
SELECT row_number() OVER (ORDER BY round(abs_corr, 9) DESC, feature_name) AS rank, *
FROM correlations QUALIFY rank <= 15"""

UNSEEN_LEVELS = f"""WITH seen AS (FROM quotes UNION ALL BY NAME FROM offers)
SELECT input_column, category_level, count(quote_id) AS n_quotes, count(DISTINCT offer_id) AS n_offers
FROM ({unpivot_categoricals_sql("seen")}) LEFT JOIN model_levels USING (input_column)
WHERE NOT coalesce(list_contains(levels, category_level), false) GROUP BY ALL"""
