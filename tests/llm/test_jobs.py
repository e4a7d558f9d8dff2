"""Integration tests for the corpus jobs and pipeline."""

import re
import struct
import zlib

import pytest

import corpus_pipeline
from feescope.llm import jobs, jobs_sql
from feescope.workspace import store
from tests.llm import corpus
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    column,
    physical_plan,
    run_sql,
    settings,
    read_stored_rows,
)


@pytest.fixture(autouse=True)
def surrogate_key(spark):
    with settings(spark, {jobs.SURROGATE_KEY_SETTING: "made up for the tests"}):
        yield


@pytest.mark.parametrize("job", [jobs.filter_page_urls, jobs.judge_document_quality])
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        job(spark, data_dir), run_sql(data_dir, getattr(jobs_sql, job.__name__.upper()))
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.filter_page_urls,
        jobs.scan_document_licenses,
        jobs.judge_document_quality,
        jobs.format_conversations,
    ],
)
def test_sql_only_jobs_use_no_python_udfs_or_cross_joins(spark, small_dir, job):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(job(spark, small_dir))
    )


def test_sentencepiece_encoding_round_trips_every_document(spark, small_dir):
    rows = jobs.encode_sentence_pieces(spark, small_dir).collect()
    assert len(rows) == len(read_stored_rows(small_dir, "documents"))
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, tmp_path):
    corpus.documents(spark, [None, "a"]).write.parquet(f"{tmp_path}/documents.parquet")
    null_row, text_row = sorted(
        jobs.find_near_duplicate_documents(spark, tmp_path).collect()
    )
    assert null_row == (0, "0" * 16, 0) and re.fullmatch(
        "[0-9a-f]{16}", text_row.fingerprint
    )


def test_each_pipeline_stage_applies_its_transformation(spark):
    bodies = [corpus.prose(seed, 1500) for seed in range(6)]
    # The email address is synthetic.
    texts = [
        *(f"Home | About\n{body}" for body in bodies[:5]),
        f"{bodies[5]} kim@example.org",
    ]
    texts += [None, "too short", "spam " * 99, bodies[0].upper(), bodies[1] + " more"]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, texts)).selectExpr(
        "*", "0L AS n_chars"
    )
    columns, outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, ""), name)
        rows = docs_df.collect()
        assert docs_df.columns == columns
        assert all(
            row.n_chars == len(row.text) and row.kept == row.spans == "mine"
            for row in rows
        )
        outputs.append({row.doc_id: row.text for row in rows})
    assert outputs[0] == dict(enumerate(bodies[:5])) | {i: texts[i] for i in (5, 9, 10)}
    assert outputs[1] == {i: outputs[0][i] for i in range(6)}
    assert [i for i in range(6) if outputs[2][i] != outputs[1][i]] == [
        5
    ] and "kim@" not in outputs[2][5]

    chunks = corpus_pipeline.pack(spark, docs_df, "").collect()
    assert {chunk.doc_id for chunk in chunks} == set(range(6))
    assert all(
        chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{chunk.length}I", *chunk.ids))
        for chunk in chunks
    )


@pytest.mark.parametrize(
    ("stage", "doc_ids"),
    [
        (corpus_pipeline.filter_by_quality, [None, 3, 4, 4, 5]),
        (corpus_pipeline.deduplicate, [None, 1, 3, 4]),
        (corpus_pipeline.pseudonymise, [None, 1, 2, 3, 4, 4, 5]),
        (corpus_pipeline.pack, [None, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_without_upstream_filtering(spark, stage, doc_ids):
    rows = [(1, None, None), (2, "", "a"), (3, corpus.prose(1, 100_000), None)]
    rows += [(doc_id, corpus.prose(2, 30), "a") for doc_id in (4, 4, 5, None)]
    docs_df = corpus.with_clashing_columns(corpus.documents_from_rows(spark, rows))
    with settings(spark, LARGE_SCALE_CONF):
        result_df = store(stage(spark, docs_df, ""), "odd")
    if stage is corpus_pipeline.pack:
        result_df = result_df.filter("start = 0")
    else:
        assert set(result_df.collect()) <= set(docs_df.collect())
    assert column(result_df, "doc_id", "doc_id") == doc_ids


def test_pipeline_handles_empty_input(spark, tmp_path):
    corpus.documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
