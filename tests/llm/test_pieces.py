from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from feescope.llm.lattice import PieceLattice, suffix_array
from feescope.llm.pieces import PieceCodec
from feescope.workspace import create_small_dataframe
from tests.llm import corpus
from tests.support import column


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=corpus.tokenizer_file("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, corpus.tokenizer_file("piece_bpe_32k.model"))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=200),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth):
    order = suffix_array(np.array(symbols, np.uint32), depth).tolist()
    prefixes = [symbols[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(symbols))) and prefixes == sorted(prefixes)


def test_token_ids_match_sentencepiece_and_round_trip(spark, codec, library):
    rng = Random(6)
    random_texts = [
        library.decode(rng.choices(range(259, 32_000), k=40)) for _ in range(300)
    ]
    runs = [
        symbol * n
        for symbol in (" ", "a", "=", "ab", "\r")
        for n in (2, 3, 15, 17, 31, 1000)
    ]
    long_word = corpus.prose(2, 100_000).replace(" ", "1")
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "<s> <0x41> </s>",
        *random_texts,
        *runs,
        corpus.prose(1, 50_000),
        long_word,
        "one",
    ]
    encoded_df = corpus.documents(spark, texts).withColumn(
        "ids", codec.encode(col("text"))
    )
    actual = (
        encoded_df.withColumn("again", codec.decode(col("ids")))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["ids"].to_pylist() == [
        None if text is None else library.encode(text) for text in texts
    ]
    assert actual["again"].to_pylist() == texts


def test_decode_handles_null_special_and_invalid_token_ids(spark, codec, library):
    hello_ids = library.encode("Hello")
    byte_id = library.piece_to_id("<0xE4>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, byte_id],
        [*hello_ids, 0],
        [*hello_ids, None],
        [*hello_ids, 99_999],
    ]
    ids_df = create_small_dataframe(
        spark, list(enumerate(id_lists)), "n int, ids array<int>"
    )
    texts = column(ids_df.withColumn("text", codec.decode(col("ids"))), "text", "n")
    assert texts == [
        None,
        "",
        "Hello",
        "Hello\ufffd",
        *[library.decode([*hello_ids, 0])] * 3,
    ]


def test_empty_input_returns_no_rows(spark, codec):
    assert corpus.documents(spark, []).select(codec.encode(col("text"))).collect() == []


def test_unigram_encoding_scores_at_least_as_high_as_sentencepiece(
    spark, library, tmp_path
):
    # Later protobuf fields override earlier ones, so appending these bytes sets the model type to unigram.
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(library.serialized_model_proto() + b"\x12\x02\x18\x01")
    texts = [
        "Unbelievably, the quick brown foxes jumped.",
        "Überraschung für dich",
        corpus.prose(3, 30),
    ]
    reference_ids = SentencePieceProcessor(model_file=str(model_file)).encode(texts)
    rows = sorted(
        PieceCodec(spark, model_file)
        .encode_documents(corpus.documents(spark, texts))
        .collect()
    )
    for row, text, ids in zip(rows, texts, reference_ids, strict=True):
        assert row.round_trip and row.ids != library.encode(text)
        assert sum(library.get_score(row.ids)) >= sum(library.get_score(ids))


def test_unigram_segmentation_maximises_score():
    rng = Random(3)
    pieces = [
        "a",
        "b",
        *rng.sample(
            ["".join(p) for n in (2, 3, 4) for p in product("ab", repeat=n)], 14
        ),
    ]
    scores = [-rng.uniform(1, 6) for _ in pieces]

    def compute_best_score(word: str) -> float:
        prefix_matches = (
            (piece, score)
            for piece, score in zip(pieces, scores)
            if word.startswith(piece)
        )
        return max(
            (
                score + compute_best_score(word[len(piece) :])
                for piece, score in prefix_matches
            ),
            default=0,
        )

    words = ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(100)]
    paths, unknown_chars = PieceLattice(pieces, scores, merges=False).segment(
        [*words, "a?b"]
    )
    for word, path in zip(words, paths.to_pylist()):
        assert "".join(pieces[piece_id] for piece_id in path) == word
        assert sum(scores[piece_id] for piece_id in path) == pytest.approx(
            compute_best_score(word)
        )
    assert (paths[-1].as_py(), unknown_chars) == ([0, len(pieces), 1], ["?"])
