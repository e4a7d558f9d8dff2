"""Streaming jobs must produce the same tables regardless of arrival order, batching and restarts."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feescope.plans import streams, streams_sql
from tests.support import assert_same_rows, run_sql

STREAMED_TABLES = {
    "stream_service_catalog": "quotes",
    "stream_corridor_competition": "quotes",
    "stream_release_costs": "quote_updates",
    "stream_compare_requests": "requests",
    "stream_overpriced_offers": "offers",
    "stream_residual_monitor": "offers",
}


def split_into_batches(table):
    """Split rows randomly into four batches, delaying the latest quarters so that the window advances."""
    indices = random.Random(11).sample(range(table.num_rows), table.num_rows)
    if "period" in table.column_names:
        periods = table["period"].to_pylist()
        early_indices = [i for i in indices if (periods[i] or "") < "2024"][
            : table.num_rows // 4
        ]
        indices = early_indices + [i for i in indices if i not in set(early_indices)]
    batch_size = -(-table.num_rows // 4)
    return [
        table.take(indices[start : start + batch_size])
        for start in range(0, table.num_rows, batch_size)
    ]


def run_with_stops(spark, name: str, source: str, folder: Path):
    """Run a stream through several restarts and return the (actual, expected) tables after each."""
    table_name = STREAMED_TABLES[name]
    data_dir = folder / "data"
    output_dir = folder / "output"
    shutil.copytree(
        source, data_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    landing_dir = data_dir / f"{table_name}.parquet"
    landing_dir.mkdir()
    batches = split_into_batches(pq.read_table(f"{source}/{table_name}.parquet"))

    def write_batches_and_run(*batch_indices: int):
        for index in batch_indices:
            pq.write_table(batches[index], landing_dir / f"{index}.parquet")
        result = getattr(streams, name)(spark, str(data_dir), str(output_dir)).toArrow()
        return result, run_sql(data_dir, getattr(streams_sql, name.upper()))

    assert (
        getattr(streams, name)(spark, str(data_dir), str(output_dir)).isEmpty()
        or table_name == "quote_updates"
    )
    results = [write_batches_and_run(0), write_batches_and_run(1, 2)]
    # Simulate a crash between writing a micro-batch and committing it, which makes Spark replay it.
    [commit_log_dir] = output_dir.glob("*/_progress/commits")
    for commit_file in [*commit_log_dir.glob("1*"), *commit_log_dir.glob(".1*")]:
        commit_file.unlink()
    return [*results, write_batches_and_run(3), write_batches_and_run()]


@pytest.fixture(scope="module")
def runs(spark, messy_dir, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        return {
            name: pool.submit(
                run_with_stops, spark, name, messy_dir, tmp_path_factory.mktemp(name)
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_matches_reference_sql_after_each_restart_and_replay(runs, name):
    for result, expected in runs[name].result():
        assert expected.num_rows > 0
        assert_same_rows(result, expected)
