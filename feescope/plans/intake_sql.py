"""DuckDB SQL reference queries for the intake jobs."""

from feescope.plans.common_sql import (
    CLEAN,
    MERGED,
    PREPARED,
    SERVICE_KEY,
    parse_number_sql,
)
from feescope.schema import SHEET_HEADERS

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'

_LINES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
    FROM export_lines),
headers AS (
    SELECT file_name, coalesce(first(fields ORDER BY line_id) FILTER (line_no = 1), []) AS header
    FROM split GROUP BY file_name),
files AS (
    SELECT file_name, header, string_agg(wanted, '|' ORDER BY wanted)
        FILTER (len(list_filter(header, lambda h: h = wanted)) <> 1) AS bad_headers
    FROM headers, unnest({list(SHEET_HEADERS.values())}) AS required(wanted) GROUP BY ALL),
lines AS (
    SELECT *, line_text <> '' AND coalesce(len(fields) = len(header), false) AS sound
    FROM split JOIN files USING (file_name))"""


def _field_sql(header: str) -> str:
    value = f"fields[list_position(header, '{header}')]"
    null_markers = (
        "('', 'N/A', 'NA', 'n/a', '#N/A', 'null', 'NULL', 'None', 'NaN', 'nan')"
    )
    return f"CASE WHEN {value} NOT IN {null_markers} THEN {value} END"


INGEST_QUOTE_EXPORT = f"""WITH {_LINES},
accepted AS (
    SELECT line_id, file_name,
        {", ".join(f"{_field_sql(header)} AS {column}" for column, header in SHEET_HEADERS.items())}
    FROM lines WHERE line_no <> 1 AND bad_headers IS NULL AND sound)
SELECT * EXCLUDE (send_amount_raw, total_cost_raw),
    {parse_number_sql("send_amount_raw")} AS send_amount, {parse_number_sql("total_cost_raw")} AS total_cost_pct
FROM accepted"""

EXPORT_FILE_AUDIT = f"""WITH {_LINES}
SELECT file_name, bad_headers IS NULL AS usable, bad_headers,
    count(*) FILTER (line_no <> 1) AS n_lines,
    count(*) FILTER (line_no <> 1 AND NOT sound) AS n_malformed,
    if(usable, n_lines - n_malformed, 0) AS n_accepted
FROM lines GROUP BY file_name, bad_headers"""

DROP_EMPTY_COLUMNS = """
SELECT column_name, (SELECT count(*) FROM quotes) AS n_rows, n_filled, n_filled = 0 AS dropped
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM quotes) ON COLUMNS(*) INTO NAME column_name VALUE n_filled)"""

MERGE_QUARTERLY_RELEASE = (
    f"WITH {MERGED} SELECT * EXCLUDE (empty_note, received_at) FROM merged"
)

PREPARE_TRAINING_QUOTES = f"WITH {PREPARED} SELECT * FROM prepared"

REJECTED_QUOTES = f"""WITH {PREPARED}
SELECT quote_id,
    CASE WHEN total_cost_raw IS NULL THEN 'cost_missing'
         WHEN total_cost_pct IS NULL THEN 'cost_not_number'
         WHEN total_cost_pct < 0 THEN 'cost_negative'
         WHEN total_cost_pct > 50 THEN 'cost_too_high'
         WHEN corridor IS NULL THEN 'corridor_missing'
         WHEN corridor NOT IN (SELECT corridor FROM busy) THEN 'corridor_thin'
         WHEN period IS NULL THEN 'period_missing'
         ELSE 'amount_unusable' END AS reason,
    period, corridor, send_amount_raw, total_cost_raw
FROM parsed WHERE quote_id NOT IN (SELECT quote_id FROM prepared)"""

_STAGES = {
    "raw": "quotes",
    "clean": "clean",
    "volume": "busy",
    "prepared": "prepared",
    "train": "prepared WHERE NOT is_test",
    "test": "prepared WHERE is_test",
}
STAGE_COUNTS = f"WITH {PREPARED} " + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT corridor) AS n_corridors FROM {source}"
    for stage, source in _STAGES.items()
)

TARGET_SUMMARY = f"""WITH {CLEAN}
SELECT (SELECT count(*) FROM quotes) AS n_raw, count(*) AS n_clean,
    avg(total_cost_pct) AS mean_cost_pct, median(total_cost_pct) AS median_cost_pct
FROM clean"""

CORRIDOR_VOLUME = f"""WITH {CLEAN}
SELECT corridor, count(*) AS n_quotes FROM clean WHERE corridor IS NOT NULL GROUP BY corridor"""

DROP_LOW_VOLUME_CORRIDORS = f"WITH {PREPARED} SELECT * EXCLUDE (send_amount) FROM busy"

CORRIDOR_FIRST_VALUES = """
SELECT corridor, count(*) AS n_quotes,
    arg_min(source_name, quote_id) AS source_name,
    arg_min(destination_name, quote_id) AS destination_name,
    arg_min(firm_type, quote_id) AS firm_type,
    arg_min(payment_instrument, quote_id) AS payment_instrument,
    arg_min(pickup_method, quote_id) AS pickup_method,
    arg_min(speed_actual, quote_id) AS speed_actual,
    arg_min(send_amount_raw, quote_id) AS send_amount_raw
FROM quotes WHERE corridor IS NOT NULL GROUP BY corridor"""

CONFLICTING_SERVICE_QUOTES = f"""
SELECT {SERVICE_KEY}, period, count(*) AS n_quotes,
    count(DISTINCT (speed_actual, firm_type, source_name, source_region, source_income,
                    destination_name, destination_region, destination_income)) AS n_versions,
    min(quote_id) AS kept_quote_id, first(speed_actual ORDER BY quote_id) AS kept_speed
FROM quotes WHERE period IS NOT NULL GROUP BY ALL HAVING n_versions > 1"""
