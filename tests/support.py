"""Helpers for building small test tables and comparing results."""

import csv
import io
import math
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feescope.schema import CATEGORICALS, TABLE_SCHEMAS
from feescope.workspace import ROWS_PER_TASK_SETTING

# Spark config that forces a few hundred rows through the code paths meant for large tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "40",
}

# A synthetic price record that passes all validation checks.
_DEFAULT_PRICE_ROW = {
    "source_code": "AAA",
    "source_name": "Aland",
    "source_region": "North",
    "source_income": "High",
    "destination_code": "BBB",
    "destination_name": "Bland",
    "destination_region": "South",
    "destination_income": "Low",
    "corridor": "AAABBB",
    "firm": "Acme Pay",
    "firm_type": "Bank",
    "payment_instrument": "Cash",
    "sending_location": "Website",
    "speed_actual": "Same day",
    "pickup_method": "Cash",
    "send_amount_raw": "200",
    "total_cost_raw": "5",
}
_DEFAULT_TIMESTAMP = datetime(2025, 2, 3, 4, 5)
_DEFAULTS = {
    "quotes": _DEFAULT_PRICE_ROW
    | {"period": "2025_1Q", "received_at": _DEFAULT_TIMESTAMP},
    "quote_updates": _DEFAULT_PRICE_ROW
    | {"period": "2025_1Q", "received_at": _DEFAULT_TIMESTAMP},
    "offers": _DEFAULT_PRICE_ROW | {"seen_at": _DEFAULT_TIMESTAMP, "origin": "user"},
    "requests": {
        "requested_at": _DEFAULT_TIMESTAMP,
        "source_name": "Aland",
        "destination_name": "Bland",
    },
    "export_lines": {"file_name": "prices.csv"},
}


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table with valid defaults and IDs starting at 1, overridden by ``rows``."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        _DEFAULTS[table_name] | {schema[0].name: i} | dict(row)
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_varied_quotes(n_rows: int) -> list[dict]:
    """Generate synthetic quotes across two quarters with varying features and costs."""
    rng = random.Random(3)
    return [
        {
            "period": rng.choice(["2022_1Q", "2025_1Q"]),
            "firm_type": rng.choice(["Bank", "Post", "Shop", None]),
            "pickup_method": rng.choice(["Cash", "Door"]),
            "send_amount_raw": str(50 * rng.randint(1, 12)),
            "total_cost_raw": str(rng.uniform(0, 20)),
        }
        for _ in range(n_rows)
    ]


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> None:
    """Build each table with ``arrow_table`` and write it to ``output_dir`` as Parquet."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")


def column(df: DataFrame, name: str, order_by: str) -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def _resolve_file_path(data_dir: str | Path, file_name: str) -> Path:
    unversioned_path = Path(data_dir, file_name)
    if unversioned_path.exists():
        return unversioned_path
    return max(Path(data_dir, unversioned_path.stem).glob("v*/_PUBLISHED")).with_name(
        file_name
    )


def read_stored_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(
        _resolve_file_path(data_dir, f"{table_name}.parquet")
    ).to_pylist()


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    doubles_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in doubles_last]
    for row, expected_row in zip(
        *(t.sort_by(sort_keys).to_pylist() for t in (actual, expected)), strict=True
    ):
        assert all(
            _is_close(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def walk_trees(trees: Iterable[list[Mapping]], row: Mapping) -> float:
    """Compute a reference prediction by traversing each stored tree node by node."""
    one_hot = {
        f"{name}_{'UNK' if row[name] is None else row[name]}": 1.0
        for name in CATEGORICALS
    }
    features = one_hot | {
        name: row[name] for name in ("log_send_usd", "corridor_firm_count")
    }
    prediction = 0.0
    for nodes in trees:
        node = nodes[0]
        while node["feature_name"] is not None:
            is_below = features.get(node["feature_name"], 0.0) < node["threshold"]
            node = nodes[node["below_node"] if is_below else node["else_node"]]
        prediction += node["leaf_value"]
    return prediction


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_report_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read a CSV report's part files with the standard library CSV reader."""
    rows = []
    for part in sorted(_resolve_file_path(data_dir, f"{name}.csv").glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows
