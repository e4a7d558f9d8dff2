import heapq
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feescope.llm.packing import assemble_sequences, pack_documents, shortest_pack_first
from tests.llm import corpus
from tests.support import assert_same_rows

END = 1


def run_packing(docs_df, sequence_length, vocabulary="byte_bpe_50k.json"):
    return pack_documents(
        docs_df, corpus.tokenizer_file(vocabulary), END, sequence_length
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_plan_matches_naive_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        heapq.heappush(
            pack_lengths,
            length
            + (
                heapq.heappop(pack_lengths)
                if pack_lengths and pack_lengths[0] + length <= 32
                else 0
            ),
        )
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.n_sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == Counter(histogram) and len(patterns) <= 2 * len(histogram)
    assert sorted(p.filled for p in patterns for _ in range(p.n_sequences)) == sorted(
        pack_lengths
    )


def test_packing_plan_size_is_independent_of_corpus_size():
    assert shortest_pack_first({100: 10**12}, 2048) == [
        (2000, ((100, 20),), 5 * 10**10)
    ]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packs_every_token_exactly_once_without_gaps(spark, vocabulary):
    rng = Random(1)
    fragments = [*"  \n\t\u00a0\u3000aé梦7.'", "  ", "'s", "<|endoftext|>"]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(0, 20_000),
        *["a copy of one text"] * 150,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, texts))
    chunks = run_packing(docs_df, 64, vocabulary).collect()

    ids_by_doc = defaultdict(list)
    pack_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.length) == (
            len(ids_by_doc[chunk.doc_id]),
            len(chunk.ids),
        )
        ids_by_doc[chunk.doc_id] += chunk.ids
    tokenizer = Tokenizer.from_file(corpus.tokenizer_file(vocabulary))
    for doc_id, text in enumerate(texts):
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END,
        ]
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, chunk.doc_tokens) == (
            pack_lengths[chunk.sequence_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        pack_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(pack_lengths) == list(range(len(pack_lengths)))
        and max(pack_lengths.values()) == 64
    )
    assert pack_lengths.total() > 0.98 * 64 * len(pack_lengths)


def test_packing_is_independent_of_partitioning(spark):
    docs_df = corpus.documents(spark, [corpus.prose(n, n % 9) for n in range(200)])
    assert_same_rows(
        run_packing(docs_df, 16).drop("ids"),
        run_packing(docs_df.repartition(5), 16).drop("ids"),
    )


def test_packs_duplicate_rows_and_null_doc_ids(spark):
    docs_df = corpus.documents_from_rows(
        spark, [(1, "a", None), (1, "a", None), (None, None, None)]
    )
    [sequence] = assemble_sequences(
        run_packing(docs_df, 8), pad_id=0, sequence_length=8
    ).collect()
    assert sequence == (0, 5, [64, END, 64, END, END, 0, 0, 0], [1, 1, None], [0, 2, 4])


def test_power_of_two_length_is_not_padded(spark):
    [sequence] = assemble_sequences(
        run_packing(corpus.documents(spark, ["a"]), 8), 0, 8
    ).collect()
    assert sequence.ids == [64, END]


def test_empty_input_returns_no_rows(spark):
    assert run_packing(corpus.documents(spark, []), 8).collect() == []
