"""Check that incremental write cost scales with the size of the change, not the size of the table."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feescope.plans import intake, streams
from feescope.sources.snapshots import SnapshotStore
from feescope.streaming import sinks
from tests.support import arrow_table, write_tables


def parts(store_dir: Path, table: str) -> tuple[int, int]:
    """Return the written and total partition counts for the latest version of a table."""
    manifest_path = max(store_dir.glob(f"v*/{table}.parts.json"))
    written_partitions = list(manifest_path.parent.glob(f"{table}.parquet/*=*"))
    return len(written_partitions), len(json.loads(manifest_path.read_text())["paths"])


def write_batch_file(
    data_dir: Path, table: str, batch_id: int, rows: list[dict]
) -> None:
    (data_dir / f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), data_dir / f"{table}.parquet" / f"{batch_id}.parquet"
    )


def test_release_merge_rewrites_only_affected_period_partitions(spark, tmp_path):
    write_tables(
        tmp_path,
        quotes=[{"period": f"{year}_1Q"} for year in [*range(2020, 2026), 2020]],
    )
    write_batch_file(tmp_path, "quote_updates", 0, [])
    intake.merge_quarterly_release(spark, tmp_path, tmp_path / "out")
    write_batch_file(
        tmp_path, "quote_updates", 1, [{"quote_id": 1, "period": "2021_1Q"}]
    )
    for n_written in (2, 0):
        merged_df = intake.merge_quarterly_release(spark, tmp_path, tmp_path / "out")
        assert parts(tmp_path / "out/quotes", "quotes") == (n_written, 6)
        assert [row.period for row in merged_df.filter("quote_id = 1").collect()] == [
            "2021_1Q"
        ]


def test_new_quote_rewrites_one_partition_of_streamed_catalog(spark, tmp_path):
    write_batch_file(
        tmp_path, "quotes", 0, [{"corridor": f"corridor {n}"} for n in range(99)]
    )
    streams.stream_service_catalog(spark, tmp_path, tmp_path)
    write_batch_file(tmp_path, "quotes", 1, [{"quote_id": 100}])
    assert streams.stream_service_catalog(spark, tmp_path, tmp_path).count() == 100
    assert {
        parts(tmp_path / "live_catalog", name) for name in ("catalog", "newest_quotes")
    } == {(1, 8)}


def test_update_rewrites_one_partition_without_rereading_quotes(spark, tmp_path):
    write_tables(tmp_path, quotes=[{}] * 100)
    write_batch_file(
        tmp_path, "quote_updates", 0, [{"quote_id": n} for n in range(1, 100)]
    )
    streams.stream_release_costs(spark, tmp_path, tmp_path)
    write_tables(tmp_path, quotes=[])
    write_batch_file(
        tmp_path,
        "quote_updates",
        1,
        [{"update_id": 100, "quote_id": 100, "total_cost_raw": "30"}],
    )
    [metrics] = streams.stream_release_costs(spark, tmp_path, tmp_path).collect()
    assert metrics == ("2025_1Q", "South", 100, 100, 5.25)
    assert parts(tmp_path / "live_costs", "applied_updates") == (1, 8)
    assert parts(tmp_path / "live_costs", "originals") == (0, 8)


def test_appended_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "PARTS_PER_MERGE", 3)
    for n in range(13):
        pq.write_table(pa.table({"n": [n]}), tmp_path / f"{n}.parquet")
    reader = spark.readStream.schema("n long").option("maxFilesPerTrigger", 1)
    stream_df = reader.parquet(f"{tmp_path}/*.parquet")
    output_dir = str(tmp_path / "out")
    sinks.run_available_now(
        sinks.append_batches(
            stream_df, output_dir, "numbers", "n long", lambda batch: batch
        )
    )
    assert sorted(SnapshotStore(spark, output_dir).read("numbers").collect()) == [
        (n,) for n in range(13)
    ]
    assert parts(tmp_path / "out", "numbers") == (1, 3)
