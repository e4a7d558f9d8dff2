"""Tests for the tables written by the intake jobs. Return values are checked against SQL elsewhere."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from feescope.operators import ingest
from feescope.plans import intake, intake_sql
from feescope.schema import SHEET_HEADERS
from feescope.sources.snapshots import SnapshotStore
from feescope.sources.tables import read_table
from tests.support import assert_same_rows, column, frame, run_sql, read_stored_rows


def test_rejected_lines_include_rejection_reason(spark):
    header = ",".join(SHEET_HEADERS.values())
    record = ",".join(["x"] * 18)
    # Only the last record of the first file is valid; the rest are deliberately invalid.
    files = {
        "good": [header, "", record + '"', record + ",x", record],
        "bad": [header.lower(), record],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    rejected_df = ingest.refused_lines(
        ingest.validate_lines(frame(spark, "export_lines", lines))
    )
    expected_reasons = [
        "empty_line",
        "bad_quoting",
        "wrong_field_count",
        "unusable_header",
    ]
    assert column(rejected_df, "reason", "line_id") == expected_reasons


def test_ingest_stores_each_record_once_across_reruns(spark, messy_dir, tmp_path):
    for _ in range(2):
        intake.ingest_quote_export(spark, messy_dir, tmp_path)
    stored_rows = read_stored_rows(tmp_path, "accepted_quotes") + read_stored_rows(
        tmp_path, "refused_lines"
    )
    data_lines = [
        line
        for line in read_stored_rows(messy_dir, "export_lines")
        if line["line_no"] != 1
    ]
    assert Counter(row["line_id"] for row in stored_rows) == Counter(
        line["line_id"] for line in data_lines
    )


def test_drop_empty_columns_writes_all_quotes_without_empty_column(
    spark, small_dir, tmp_path
):
    intake.drop_empty_columns(spark, small_dir, tmp_path)
    expected_df = read_table(spark, small_dir, "quotes").drop("empty_note")
    assert_same_rows(read_table(spark, tmp_path, "filled_quotes"), expected_df)


def test_release_merge_is_idempotent_after_interrupted_run(spark, messy_dir, tmp_path):
    store = SnapshotStore(spark, f"{tmp_path}/quotes")
    first_run_df = intake.merge_quarterly_release(spark, messy_dir, tmp_path)
    merged_df = store.read("quotes")
    assert merged_df.columns == read_table(spark, messy_dir, "quotes").columns
    assert merged_df.count() == merged_df.select("quote_id").distinct().count()

    merged_df.limit(3).write.parquet(f"{store.location}/v000001-stopped/quotes.parquet")
    rerun_df = intake.merge_quarterly_release(spark, messy_dir, tmp_path)
    assert_same_rows(store.read("quotes"), merged_df)
    assert_same_rows(rerun_df, first_run_df)
    assert {row.outcome for row in rerun_df.collect()} == {
        "kept",
        "replaced",
        "inserted",
    }


@pytest.mark.parametrize("later_first", [False, True])
def test_incremental_merges_match_full_merge_in_either_order(
    spark, messy_dir, tmp_path, later_first
):
    shutil.copyfile(f"{messy_dir}/quotes.parquet", tmp_path / "quotes.parquet")
    updates = pq.read_table(f"{messy_dir}/quote_updates.parquet")
    is_later = updates["update_id"].to_numpy() >= 100
    for batch_mask in (is_later == later_first, is_later != later_first):
        pq.write_table(updates.filter(batch_mask), tmp_path / "quote_updates.parquet")
        merged_df = intake.merge_quarterly_release(spark, tmp_path, tmp_path)
    assert_same_rows(merged_df, run_sql(messy_dir, intake_sql.MERGE_QUARTERLY_RELEASE))
    assert intake.target_summary(spark, tmp_path).first().n_raw == merged_df.count()
