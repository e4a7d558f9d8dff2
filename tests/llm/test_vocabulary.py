"""Tests that the encoder's fast paths produce the same token IDs as the ``tokenizers`` library."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from feescope.llm.vocabulary import Vocabulary
from tests.llm import corpus
from tests.support import read_stored_rows

BYTE_LEVEL = "byte_bpe_50k.json"


def assert_ids_match_library(
    tokenizer_file: str, texts: list[str], has_ranks: bool
) -> None:
    vocabulary = Vocabulary.read(tokenizer_file)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    assert vocabulary.by_word and bool(vocabulary.ranks) == has_ranks
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.encoder()(pa.array(texts)).to_pylist() == expected


def test_document_token_ids_match_reference_tokenizer(medium_dir):
    texts = [row["text"] for row in read_stored_rows(medium_dir, "documents")]
    assert_ids_match_library(corpus.tokenizer_file(BYTE_LEVEL), texts, has_ranks=True)


def test_unicode_pre_tokenization_matches_reference_tokenizer():
    texts = [
        f"a{c}b {c}{c} 1{c}2 .{c}, {c}'s\n{c} {c}" for c in map(chr, range(0x3100))
    ]
    texts += [
        "an end<|endoftext|>and more",
        "one " + "long" * 50_000 + " word",
        "they'll  'd I'M",
    ]
    assert_ids_match_library(corpus.tokenizer_file(BYTE_LEVEL), texts, has_ranks=True)


@pytest.mark.parametrize(
    ("tokens", "merges"),
    [
        pytest.param(["bc", "ab"], [("a", "b"), ("b", "c")], id="ids out of order"),
        pytest.param(
            ["ab", "bc", "abc"],
            [("a", "b"), ("b", "c"), ("a", "bc")],
            id="unreachable token",
        ),
    ],
)
def test_ranks_are_disabled_when_inconsistent_with_bpe_merges(tmp_path, tokens, merges):
    tokenizer = Tokenizer(
        BPE({token: i for i, token in enumerate(ByteLevel.alphabet() + tokens)}, merges)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert_ids_match_library(path, ["abc", "x abcabc bc"], has_ranks=False)
