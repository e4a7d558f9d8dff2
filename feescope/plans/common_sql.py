"""DuckDB SQL that the statements of several jobs share, as named subqueries.

The statements are meant to be plainly right rather than fast, and share no code with the jobs.
"""

CATEGORICALS = (
    "firm_type",
    "payment_instrument",
    "sending_location",
    "speed_actual",
    "pickup_method",
    "source_region",
    "destination_region",
    "source_income",
    "destination_income",
)
SERVICE_KEY = "corridor, firm, payment_instrument, sending_location, pickup_method"
SERVICE_ORDER = ", ".join(f"{name} NULLS LAST" for name in SERVICE_KEY.split(", "))
DESCRIPTION_COLUMNS = """source_code, source_name, source_region, source_income,
    destination_code, destination_name, destination_region, destination_income,
    firm, firm_type, payment_instrument, sending_location, speed_actual, pickup_method, corridor"""


def parse_number_sql(text: str) -> str:
    space = r"[ \t\n\v\f\r]*"
    pattern = rf"{space}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){space}"
    value = f"try_cast(regexp_extract({text}, '^{pattern}$', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def round_sql(value: str, decimals: int) -> str:
    return f"(round_even(({value}) * {10**decimals}, 0) / {10**decimals})"


def service_join_condition(left: str, right: str) -> str:
    names = SERVICE_KEY.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def unpivot_categoricals_sql(source: str) -> str:
    """Every row of ``source`` once per categorical, with ``input_column`` and ``category_level``."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS input_column, {position} AS column_position, "
        f"coalesce({name}, 'UNK') AS category_level FROM {source}"
        for position, name in enumerate(CATEGORICALS)
    )


def prediction_ctes(name: str, rows: str) -> str:
    """``rows`` with the served ``prediction``, found by walking every tree. Needs WITH RECURSIVE."""
    indicators = ", ".join(f"'{c}_' || coalesce({c}, 'UNK')" for c in CATEGORICALS)
    return f"""
{name}_rows AS MATERIALIZED (
    SELECT *, [{indicators}] AS indicators,
        dense_rank() OVER (ORDER BY log_send_usd, corridor_firm_count, {indicators}) AS case_no
    FROM ({rows})),
{name}_features AS MATERIALIZED (
    SELECT case_no, unnest(indicators) AS feature_name, 1.0::DOUBLE AS value FROM {name}_rows
    UNION SELECT case_no, 'log_send_usd', log_send_usd FROM {name}_rows
    UNION SELECT case_no, 'corridor_firm_count', corridor_firm_count FROM {name}_rows),
{name}_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
    FROM model_trees),
{name}_walk AS (
    SELECT DISTINCT case_no, tree_id, 0 AS node_no FROM {name}_rows, model_trees
    UNION ALL
    SELECT case_no, tree_id, CASE WHEN coalesce(value, 0) < threshold THEN below_node ELSE else_node END
    FROM {name}_walk JOIN {name}_nodes USING (tree_id, node_no)
    LEFT JOIN {name}_features USING (case_no, feature_name)
    WHERE feature_name IS NOT NULL),
{name} AS (
    SELECT * EXCLUDE (indicators, case_no) FROM {name}_rows JOIN (
        SELECT case_no, sum(leaf_value) AS prediction
        FROM {name}_walk JOIN {name}_nodes USING (tree_id, node_no) GROUP BY case_no
    ) USING (case_no))"""


def catalog_ctes(name: str, source: str) -> str:
    """The catalog of the quotes in ``source``, after ``<name>_firms``, their latest competition."""
    return f"""
{name}_firms AS (
    SELECT corridor, count(DISTINCT firm) AS n_firms FROM {source}
    WHERE corridor IS NOT NULL AND period = (SELECT max(period) FROM {source}) GROUP BY corridor),
{name} AS (
    SELECT {DESCRIPTION_COLUMNS}, coalesce(n_firms, 5) AS corridor_firm_count
    FROM (
        SELECT * FROM {source}
        WHERE period IN (
            SELECT DISTINCT period FROM {source} WHERE period IS NOT NULL ORDER BY period DESC LIMIT 8)
        QUALIFY row_number() OVER (PARTITION BY {SERVICE_KEY} ORDER BY period DESC, quote_id) = 1
    ) LEFT JOIN {name}_firms USING (corridor)
    WHERE source_name IS NOT NULL AND destination_name IS NOT NULL AND firm IS NOT NULL)"""


def extended_catalog_sql(name: str) -> str:
    """The ``catalog_of`` that name, with the services that only offers know."""
    return f"""
SELECT *, 'survey' AS origin, NULL::BIGINT AS offer_id FROM {name}
UNION ALL
SELECT {DESCRIPTION_COLUMNS}, coalesce(n_firms, 5), origin, offer_id
FROM (
    FROM offers QUALIFY row_number() OVER (PARTITION BY {SERVICE_KEY} ORDER BY seen_at DESC, offer_id) = 1
) AS latest LEFT JOIN {name}_firms USING (corridor)
WHERE source_name IS NOT NULL AND destination_name IS NOT NULL AND firm IS NOT NULL
    AND NOT EXISTS (FROM {name} WHERE {service_join_condition(name, "latest")})"""


CLEAN = f"""
parsed AS (
    SELECT *, {parse_number_sql("total_cost_raw")} AS total_cost_pct, {parse_number_sql("send_amount_raw")} AS send_amount
    FROM quotes),
clean AS (SELECT * FROM parsed WHERE total_cost_pct BETWEEN 0 AND 50)"""

PREPARED = f"""{CLEAN},
busy AS (
    SELECT * FROM clean WHERE corridor IS NOT NULL QUALIFY count(*) OVER (PARTITION BY corridor) >= 20),
prepared AS (
    SELECT quote_id, period, corridor, firm,
        {", ".join(f"coalesce({name}, 'UNK') AS {name}" for name in CATEGORICALS)},
        send_amount, ln(1 + coalesce(send_amount, 200)) AS log_send_usd,
        corridor_firm_count, total_cost_pct,
        ('0x' || substr(md5('42:' || quote_id), 1, 8))::BIGINT % 100 < 20 AS is_test
    FROM busy JOIN (
        SELECT corridor, period, count(DISTINCT firm) AS corridor_firm_count FROM clean GROUP BY ALL
    ) USING (corridor, period)
    WHERE coalesce(send_amount, 200) > -1)"""

SCORED = f"""{PREPARED}, {prediction_ctes("scored", "FROM prepared")},
residuals AS (SELECT *, total_cost_pct - prediction AS residual FROM scored)"""

CATALOG = catalog_ctes("services", "quotes")

MERGED = """
winning AS (
    SELECT * FROM quote_updates
    QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY update_id DESC) = 1),
merged AS (
    SELECT *, NULL::BIGINT AS update_id, 'kept' AS outcome FROM quotes ANTI JOIN winning USING (quote_id)
    UNION ALL BY NAME
    SELECT *, if(quote_id IN (SELECT quote_id FROM quotes), 'replaced', 'inserted') AS outcome
    FROM winning)"""

OFFER_INPUTS = f"""{CATALOG},
offer_inputs AS (
    SELECT *, coalesce(n_firms, 5) AS corridor_firm_count, {parse_number_sql("total_cost_raw")} AS total_cost_pct,
        coalesce({parse_number_sql("send_amount_raw")}, 200) AS send_amount,
        ln(CASE WHEN send_amount > -1 THEN 1 + send_amount END) AS log_send_usd
    FROM (SELECT DISTINCT * FROM offers) LEFT JOIN services_firms USING (corridor))"""

SCORED_OFFERS = (
    f"""{OFFER_INPUTS}, {prediction_ctes("scored_offers", "FROM offer_inputs")}"""
)
