"""Input table schemas and column groups shared across the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COST = "total_cost_pct"
PREDICTION = "prediction"

# Placeholder for missing categorical values.
UNKNOWN = "UNK"

# A route is a pair of country names; a corridor is a pair of country codes.
ROUTE = ("source_name", "destination_name")
CHANNEL = ("payment_instrument", "sending_location", "pickup_method")
SERVICE = ("corridor", "firm", *CHANNEL)

# Input columns for the cost models, in feature order.
NUMERICS = ("log_send_usd", "corridor_firm_count")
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
MODEL_INPUTS = (*NUMERICS, *CATEGORICALS)

COUNTRIES = tuple(
    f"{side}_{attribute}"
    for side in ("source", "destination")
    for attribute in ("code", "name", "region", "income")
)
PROVIDER = (
    "firm",
    "firm_type",
    "payment_instrument",
    "sending_location",
    "speed_actual",
    "pickup_method",
)
SERVICE_DESCRIPTION = (*COUNTRIES, *PROVIDER, "corridor")
CATALOG_COLUMNS = (*SERVICE_DESCRIPTION, "corridor_firm_count")
PRICE_COLUMNS = (*COUNTRIES, "corridor", *PROVIDER, "send_amount_raw", "total_cost_raw")

# Headers in exported price sheets that differ from our column names.
_SHEET_HEADER_OVERRIDES = {
    "payment_instrument": "payment instrument",
    "sending_location": "Sending location",
    "speed_actual": "speed actual",
    "pickup_method": "pickup method",
    "send_amount_raw": "Surveyed send amount (USD)",
    "total_cost_raw": "Total cost (%) of transaction",
}
SHEET_HEADERS = {
    name: _SHEET_HEADER_OVERRIDES.get(name, name) for name in ("period", *PRICE_COLUMNS)
}

# Strings that represent null in exported sheets.
SHEET_NULLS = ("", "N/A", "NA", "n/a", "#N/A", "null", "NULL", "None", "NaN", "nan")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_QUOTE_FIELDS = [
    StructField("quote_id", LongType()),
    *_string_fields("period", *PRICE_COLUMNS, "note", "empty_note"),
    StructField("received_at", TimestampNTZType()),
]

# Timestamps are UTC values stored as TIMESTAMP_NTZ, so results do not depend on the session time zone.
TABLE_SCHEMAS = {
    "quotes": StructType(_QUOTE_FIELDS),
    "quote_updates": StructType([StructField("update_id", LongType()), *_QUOTE_FIELDS]),
    "export_lines": StructType(
        [
            StructField("line_id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_no", IntegerType()),
            StructField("line_text", StringType()),
        ]
    ),
    "offers": StructType(
        [
            StructField("offer_id", LongType()),
            StructField("seen_at", TimestampNTZType()),
            *_string_fields("origin", *PRICE_COLUMNS),
        ]
    ),
    "requests": StructType(
        [
            StructField("request_id", LongType()),
            StructField("requested_at", TimestampNTZType()),
            *_string_fields(*ROUTE),
            StructField("amount_usd", DoubleType()),
            StructField("speed", StringType()),
            StructField("top_n", IntegerType()),
        ]
    ),
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def select_required(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Select ``columns`` from ``df``, failing fast with an error that lists all missing columns."""
    columns = list(columns)
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df.select(*columns)
