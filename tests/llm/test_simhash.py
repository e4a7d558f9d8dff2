import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from feescope.llm import golay, simhash
from feescope.workspace import create_small_dataframe
from tests.llm import corpus
from tests.support import column


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def naive_groups(fingerprints: dict[int, int], max_distance: int = 3) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return corpus.naive_connected_components(fingerprints, edges)


def test_fingerprints_match_reference(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a b c d",
        "A b c a B c a b C",
        corpus.prose(1, 70_000),
    ]
    fingerprints_df = corpus.documents(spark, texts).withColumn(
        "bits", simhash.fingerprint(col("text"))
    )
    assert [
        bits % 2**64 for bits in column(fingerprints_df, "bits", "doc_id")
    ] == list(map(slow_fingerprint, texts))


def test_golay_decoding_finds_exactly_the_codewords_within_hamming_distance_four():
    messages = np.arange(4096) << 11
    codewords = messages | golay.syndromes(messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(0, 1 << 23, 500)
    for word, indices in zip(
        words, golay.nearby_codewords(words, golay.error_patterns()), strict=True
    ):
        assert set(indices) - {-1} == set(
            np.flatnonzero(np.bitwise_count(codewords ^ word) <= 4)
        )


@pytest.mark.parametrize(
    "fingerprint", [0, 2**64 - 1, *(Random(seed).getrandbits(64) for seed in range(6))]
)
def test_fingerprints_within_hamming_distance_three_share_a_bucket_key(fingerprint):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    keys = golay.fuzzy_keys(
        np.array(flip_masks, np.uint64) ^ np.uint64(fingerprint), golay.error_patterns()
    )
    assert np.isin(keys, keys[0][keys[0] >= 0]).any(axis=1).all()


@pytest.mark.parametrize("max_distance", [1, 3])
def test_groups_match_brute_force_when_skewed_buckets_are_tiled(spark, max_distance):
    rng = Random(2)
    centres = [rng.getrandbits(63) for _ in range(40)]
    skewed_centres = centres * 5 + centres[:1] * 300
    fingerprints = [
        c ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(6)))
        for c in skewed_centres
    ]
    fingerprints_df = create_small_dataframe(
        spark, list(enumerate(fingerprints)), "doc_id long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, part_size=16
    ).drop("fingerprint")
    expected = naive_groups(dict(enumerate(fingerprints)), max_distance)
    assert sorted(groups_df.collect()) == sorted(expected.items())


def test_grouping_handles_duplicate_texts_edge_cases_and_duplicate_rows(
    either_size, spark
):
    article = corpus.prose(4, 3000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        article + " more",
        article.upper(),
        *[article] * 60,
        corpus.prose(5, 3000),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    docs_df = corpus.documents_from_rows(
        spark, [*rows, rows[3], rows[1], (None, "one", None), (None, "new", None)]
    )
    expected = naive_groups(dict(enumerate(map(slow_fingerprint, texts))))
    groups = (
        simhash.near_duplicate_groups(corpus.with_clashing_columns(docs_df))
        .drop("fingerprint")
        .collect()
    )
    assert sorted(map(tuple, groups), key=str) == sorted(
        [*expected.items(), (3, 3), (1, 0), (None, 3), (None, None)], key=str
    )
    assert expected[20] == len(corpus.EDGE_CASE_TEXTS)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "same text", "a"),
        (7, "same text", "a"),
        (9, "Same  text", "b"),
        (8, "else", None),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.documents_from_rows(spark, [*rows, (None, "else", "c")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert column(deduplicated_df, "doc_id", "doc_id") == [None, 7, 8]


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert simhash.drop_near_duplicates(corpus.documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="missed"):
        simhash.near_duplicate_groups(corpus.documents(spark, []), max_distance=4)
