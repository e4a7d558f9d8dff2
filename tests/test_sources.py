import csv
from types import SimpleNamespace

import pytest

from feescope import workspace
from feescope.plans import intake
from feescope.schema import SHEET_HEADERS, MissingColumnsError
from feescope.sources import bundles, csv_records
from feescope.sources.sheets import (
    BrokenSheetError,
    read_sheet,
    read_sheet_with_rejects,
)
from feescope.sources.snapshots import SnapshotStore
from feescope.sources.tables import read_table, write_table
from tests.support import column, physical_plan, settings, read_stored_rows

EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    " padded ",
    "Société 手数料",
    "two\nlines",
    "dos\r\nline",
    "a\\b",
]
EDGE_CASE_TEXTS += ['\\"', "#1", "mac\rline", "\ttab", "nul\0"]


def write_sheet(
    path, firms, headers=(*reversed(SHEET_HEADERS.values()), "fx. margin", "", "")
):
    """Write a CSV that mimics a spreadsheet export, with a byte-order mark, CRLF and unused columns."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(file, headers, restval="..")
        writer.writeheader()
        writer.writerows({"firm": firm} for firm in firms)


@pytest.mark.parametrize("bytes_per_task", ["1k", "128m"])
def test_sheet_rows_are_numbered_in_file_order(
    either_size, spark, tmp_path, bytes_per_task
):
    firms = [*EDGE_CASE_TEXTS, "N/A", "", *(f"firm {n}" for n in range(60))]
    for part, chunk in enumerate([firms[:5], firms[5:65], [], firms[65:]]):
        write_sheet(tmp_path / "quote_sheet.csv" / f"{part}.csv", chunk)
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, partition_conf):
        quotes = intake.import_quote_sheet(spark, tmp_path, tmp_path)
    assert quotes.columns == ["quote_id", *SHEET_HEADERS]
    assert column(quotes, "quote_id", "quote_id") == list(range(1, len(firms) + 1))
    null_markers = {"N/A": None, "": None}
    assert column(quotes, "firm", "quote_id") == [
        null_markers.get(firm, firm) for firm in firms
    ]
    assert set(column(quotes, "total_cost_raw", "quote_id")) == {".."}


def test_large_sheet_is_parsed_across_multiple_partitions(spark, tmp_path):
    firms = [
        f"firm {n}" + '\n\n"more",\r\n' * (n % 3) * (1 + 200 * (n == 50))
        for n in range(300)
    ]
    write_sheet(path := tmp_path / "sheet.csv", firms)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        lines = csv_records._read_lines_with_counts(spark, str(path))
        assert lines.rdd.getNumPartitions() > path.stat().st_size // 2048
        quotes = read_sheet(spark, path)
    assert sorted(quotes.select("quote_id", "firm").collect()) == list(
        enumerate(firms, 1)
    )


# Deliberately malformed records: too few fields, too many fields, misquoted, and truncated inside quotes.
@pytest.mark.parametrize(
    ("record", "reason", "n_loaded"),
    [
        ("a,b,c", "wrong_field_count", 52),
        ("," * 30, "wrong_field_count", 52),
        ('"a"b' + "," * 20, "bad_quoting", 52),
        ('a,"cut', "bad_quoting", 2),
    ],
)
def test_malformed_records_raise_or_are_quarantined(
    spark, tmp_path, record, reason, n_loaded
):
    write_sheet(path := tmp_path / "quote_sheet.csv", [f"firm {n}" for n in range(52)])
    lines = path.read_text(encoding="utf-8").splitlines()
    path.write_text("\n".join([*lines[:3], record, *lines[3:]]), encoding="utf-8")
    with pytest.raises(
        BrokenSheetError, match=f"line 4 of .*quote_sheet.csv: {reason}"
    ):
        read_sheet(spark, path)
    assert intake.salvage_quote_sheet(spark, tmp_path, tmp_path).count() == n_loaded
    rejected_lines = {
        row["line_no"]: row["text"]
        for row in read_stored_rows(tmp_path, "refused_records")
    }
    assert len(rejected_lines) == 53 - n_loaded and rejected_lines[4] == record


def test_multiline_record_over_size_limit_is_rejected_line_by_line(spark, tmp_path):
    write_sheet(tmp_path / "sheet.csv", ["long\n" * 99, "short\nenough"])
    quotes, rejects = read_sheet_with_rejects(
        spark, tmp_path / "sheet.csv", max_record_bytes=200
    )
    assert (column(quotes, "firm", "quote_id"), rejects.count()) == (
        ["short\nenough"],
        100,
    )


def test_parquet_sheet_can_use_existing_id_column(spark, tmp_path):
    column_exprs = [f"2.5 AS `{header}`" for header in SHEET_HEADERS.values()]
    spark.range(7, 8).selectExpr("id", *column_exprs).write.parquet(f"{tmp_path}/sheet")
    quote = read_sheet(spark, tmp_path / "sheet", "parquet", id_column="id").first()
    assert (quote.quote_id, quote.total_cost_raw) == (7, "2.5")


def test_read_sheet_raises_on_missing_required_header(spark, tmp_path):
    write_sheet(
        tmp_path / "sheet.csv",
        ["A"],
        [header.lower() for header in SHEET_HEADERS.values()],
    )
    with pytest.raises(MissingColumnsError, match="Sending location"):
        read_sheet(spark, tmp_path / "sheet.csv")


def test_read_sheet_raises_on_header_mismatch_between_files(spark, tmp_path):
    write_sheet(tmp_path / "a.csv", ["A"])
    write_sheet(tmp_path / "b.csv", ["B"], list(SHEET_HEADERS.values()))
    with pytest.raises(ValueError, match="not laid out like"):
        read_sheet(spark, tmp_path)


def test_write_table_replaces_table_and_keeps_previous_version_readable(
    spark, tmp_path
):
    first_version = write_table(spark.range(5), tmp_path, "numbers")
    write_table(first_version.filter("id < 2"), tmp_path, "numbers")
    assert read_table(spark, tmp_path, "numbers").count() == 2
    assert first_version.count() == 5


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            {
                "a": spark.range(2),
                "b": spark.range(1).selectExpr("string(raise_error('stopped'))"),
            }
        )
    assert store.read("a").count() == 1
    store.publish({"a": spark.range(3)})
    assert store.read("a").count() == 3


def test_load_bundle_uses_first_complete_location(spark, small_dir, tmp_path):
    model_tables = {
        name: read_table(spark, small_dir, name) for name in bundles.MODEL_TABLES
    }
    missing, no_catalog, uncommitted, first, second = (
        str(tmp_path / name) for name in "abcde"
    )
    SnapshotStore(spark, no_catalog).publish(model_tables)
    for name, table in (model_tables | {"catalog": spark.range(9)}).items():
        table.write.parquet(f"{uncommitted}/v000000-stopped/{name}.parquet")
    bundles.publish_bundle(first, model_tables, spark.range(1))
    bundles.publish_bundle(second, model_tables, spark.range(2))

    assert (
        bundles.load_bundle(
            spark, [missing, no_catalog, uncommitted, first, second]
        ).catalog.count()
        == 1
    )
    with pytest.raises(FileNotFoundError, match="no complete bundle"):
        bundles.load_bundle(spark, [missing, no_catalog, uncommitted])


def test_load_model_error_names_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model_trees is missing"):
        bundles.load_model(spark, str(tmp_path))


def fake_cluster_session(conf, checkpoint_dir):
    """Return a stub SparkSession with a YARN master."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(fake_cluster_session({}, None))


def test_outputs_default_to_configured_checkpoint_dir():
    session = fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}, "hdfs:///shared/session"
    )
    assert workspace.new_temp_path(session, "output").startswith(
        "hdfs:///shared/feescope/output-"
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(workspace.collect_at_most(spark.range(5), 5, "levels")) == 5
    with pytest.raises(ValueError, match="more than 5 levels"):
        workspace.collect_at_most(spark.range(6), 5, "levels")


def test_record_is_split_into_fields_once(spark, tmp_path):
    write_sheet(path := tmp_path / "sheet.csv", ["A", "b,c"])
    assert physical_plan(read_sheet(spark, path)).count("regexp_extract_all") == 1
