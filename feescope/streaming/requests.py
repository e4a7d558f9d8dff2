"""Streaming job that answers incoming comparison requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feescope.models.ensemble import TreeEnsemble
from feescope.operators import comparison
from feescope.schema import select_required
from feescope.streaming.sinks import append_batches, deduplicate_stream
from feescope.workspace import materialize

_ANSWERS_SCHEMA = (
    "request_id long, status string, n_services long, cheapest_firm string, "
    "cheapest_pct double, cheapest_usd double, savings_usd double"
)


def answer_requests(
    requests: DataFrame, catalog: DataFrame, model: TreeEnsemble, folder: str
) -> DataStreamWriter:
    """Write one row per request to ``answers``; rejected requests get only a status."""
    catalog = materialize(catalog)

    def build_answers(batch: DataFrame) -> DataFrame:
        validated_df = comparison.validate_requests(batch)
        summary_df = comparison.summarize_requests(
            validated_df.filter(comparison.is_valid()), catalog, model
        )
        result_columns = (
            "n_services",
            "cheapest_firm",
            "cheapest_pct",
            "cheapest_usd",
            "savings_usd",
        )
        rejected_df = validated_df.filter(~comparison.is_valid()).select(
            "request_id", "status"
        )
        return summary_df.select("request_id", "status", *result_columns).unionByName(
            rejected_df, allowMissingColumns=True
        )

    unique_requests = deduplicate_stream(
        select_required(requests, comparison.REQUEST_COLUMNS, "requests")
    )
    return append_batches(
        unique_requests, folder, "answers", _ANSWERS_SCHEMA, build_answers
    )
