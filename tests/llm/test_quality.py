import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feescope.llm import jobs, jobs_sql
from feescope.llm.quality import QualityLimits, apply_quality_rules, text_statistics
from tests.llm import corpus
from tests.support import assert_same_rows, column, run_sql


def naive_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = Random(4)
    fragments, weights = ["a ", "b ", "😀#\n", "<|>\r\n", " \n"], [20, 10, 2, 1, 1]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        corpus.prose(1, 150_000) + " " + corpus.prose(1, 50),
    ]
    texts += [
        "".join(rng.choices(fragments, weights, k=rng.randrange(90)))
        for _ in range(200)
    ]
    actual = (
        corpus.documents(spark, texts)
        .select("doc_id", text_statistics(col("text")))
        .collect()
    )
    assert dict(actual) == {
        doc_id: naive_statistics(text or "") for doc_id, text in enumerate(texts)
    }


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    either_size, spark
):
    footer = "Page {} of our\tSite " + corpus.prose(99, 20)
    bodies = [corpus.prose(n, 40) for n in range(7)]
    rows = [
        (n, f"{footer.format(n)}\n{bodies[n]}\n\n {footer.upper().format(77)}\r", "a")
        for n in range(4)
    ]
    rows += [(4, f"just three words\n{footer.format(5)}", "a"), (5, bodies[5], "a")]
    rows += [(6, f"{bodies[6]}\n{footer.format(1)}", "b")]
    actual = (
        apply_quality_rules(corpus.documents_from_rows(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    expected_texts = [
        *(f"{body}\n" for body in bodies[:4]),
        "just three words",
        bodies[5],
        rows[6][1],
    ]
    assert [row.text for row in actual] == expected_texts
    outcomes = [
        (row.n_lines_removed, row.n_words_removed, row.depleted, row.kept)
        for row in actual
    ]
    assert outcomes == [
        *[(2, 50, False, True)] * 4,
        (1, 25, True, False),
        *[(0, 0, False, True)] * 2,
    ]


def test_boilerplate_line_must_exceed_count_and_ratio_thresholds(spark):
    docs_df = corpus.documents(
        spark, [corpus.prose(n, 30) + "\nshared" * (n < 5) for n in range(10)], None
    )
    for thresholds, n_removed in [((4, 0.49), 5), ((5, 0.49), 0), ((4, 0.5), 0)]:
        result_df = apply_quality_rules(docs_df, QualityLimits(*thresholds))
        assert result_df.agg(F.sum("n_lines_removed")).first()[0] == n_removed


def test_removes_long_boilerplate_lines_regardless_of_host_size(spark, tmp_path):
    long_line = corpus.prose(5000, 8)
    short_line = corpus.prose(5001, 7)
    rare_line = corpus.prose(5002, 30)
    footers = [long_line] * 5 + [short_line] * 5 + [rare_line] * 4 + [""] * 3000
    texts = [f"{corpus.prose(n, 20)}\n{footer}" for n, footer in enumerate(footers)]
    corpus.documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.judge_document_quality(spark, tmp_path)
    assert column(result_df.filter("n_lines_removed > 0"), "doc_id", "doc_id") == list(
        range(5)
    )
    assert_same_rows(result_df, run_sql(tmp_path, jobs_sql.JUDGE_DOCUMENT_QUALITY))


def test_duplicate_documents_count_once_towards_line_frequency(spark):
    article = corpus.prose(1, 30)
    rows = [(doc_id, f"{article}\nmenu", "a") for doc_id in [*range(20), 0, 0, None]]
    rows += [(None, f"{corpus.prose(n, 30)}\nmenu", "a") for n in range(2, 6)]
    actual = apply_quality_rules(corpus.documents_from_rows(spark, rows)).collect()
    assert [(row.kept, row.n_words_removed) for row in actual] == [(True, 1)] * len(
        rows
    )


def test_rejects_short_repetitive_and_edge_case_texts_without_modifying_them(spark):
    repetitive_texts = [f"{'x ' * 12}{corpus.prose(1, n)}" for n in (27, 28)]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(2, 19),
        *repetitive_texts,
        corpus.prose(3, 20),
    ]
    result_df = apply_quality_rules(
        corpus.with_clashing_columns(corpus.documents(spark, texts))
    )
    assert column(result_df, "text", "doc_id") == texts
    assert column(result_df.filter("kept"), "text", "doc_id") == texts[-2:]
    corpus.assert_other_columns_kept(result_df, "n_words", "kept")


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus.documents(spark, [])).collect() == []
