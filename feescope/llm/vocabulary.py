"""Fast encoding that produces the same token ids as the ``tokenizers`` library for a vocabulary file.

Tokenization dominates the cost of packing. Two optimizations are applied when the vocabulary is verified
to support them: each distinct word is encoded once and cached, and ``tiktoken`` encodes common words.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feescope.llm.words import ID_LISTS, WordCache

# Pre-tokenization pattern used by byte-level BPE tokenizers.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Outside these stable Unicode blocks, the two libraries may disagree on which characters are letters.
_UNUSUAL_CHARACTER = r"[^\t\n\r\x20-\x7E\xA1-\x{7FF}\x{2010}-\x{2027}]"
_MAX_COMMON_WORD_LENGTH = 200

_PLAIN_WORD = r"^ \pL(?s:.*[\pL\pN\pP])?$"
_WORDS_PER_CALL = 100


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the optimizations it supports.

    ``by_word`` enables per-word caching. ``ranks`` maps token bytes to ids and enables ``tiktoken``.
    """

    definition: str
    largest_id: int
    by_word: bool
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, tokenizer_file: str) -> "Vocabulary":
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(tokenizer.to_str())
        by_word = _is_plain_byte_level(config)
        ranks = _merge_ranks(tokenizer, config["model"]) if by_word else None
        return cls(definition, max(tokenizer.get_vocab().values()), by_word, ranks)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts as token id lists, without adding tokens, padding or truncating."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            return _build_word_cache(tokenizer, self.ranks).encode
        return lambda texts: pa.array(
            [_ids(tokenizer, text) for text in texts.to_pylist()], ID_LISTS
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokenization is byte-for-byte lossless and encodes each word independently of context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in t["content"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    )


def _merge_ranks(tokenizer: Tokenizer, model: dict) -> dict[bytes, int] | None:
    """Return ``tiktoken`` merge ranks, or None if they might not reproduce the model's BPE merges.

    Merging the adjacent pair that yields the lowest id is equivalent to following the merge list,
    provided ids increase along that list and every token's string encodes to that single token.
    """
    merged = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or model["ignore_merges"]:
        return None
    if any(len(tokenizer.model.tokenize(token)) > 1 for token in merged):
        return None
    # Printable bytes map to themselves; the others map, in order, to code points starting at U+0100.
    alphabet = set(ByteLevel.alphabet())
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 0x100)
    )
    return {
        t.translate(byte_decoder).encode("latin-1"): model["vocab"][t]
        for t in (*alphabet, *merged)
    }


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )


def _build_word_cache(
    tokenizer: Tokenizer, ranks: dict[bytes, int] | None
) -> WordCache:
    added_tokens = {
        i: token.content.encode()
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    id_to_token = {
        i: token for token, i in tokenizer.get_vocab().items()
    } | added_tokens
    token_sizes = np.array(
        [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
    )
    fallback_regex = "|".join(
        [
            _UNUSUAL_CHARACTER,
            *(re.escape(token.decode()) for token in added_tokens.values()),
        ]
    )
    encode_fallback = encode_common = partial(_ids, tokenizer)
    if ranks:
        encoding = tiktoken.Encoding(
            "", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        encode_common = encoding.encode_to_numpy

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words, concatenating them at safe token boundaries to reduce per-call overhead."""
        sizes = pc.binary_length(words).to_numpy()
        is_common = ~np.asarray(pc.match_substring_regex(words, fallback_regex)) & (
            sizes <= _MAX_COMMON_WORD_LENGTH
        )
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        is_boundary = ~is_plain[:-1] | ~is_plain[1:] | (is_common[:-1] != is_common[1:])
        is_boundary[::_WORDS_PER_CALL] = True
        starts = np.append(0, np.flatnonzero(is_boundary) + 1)
        runs = pa.ListArray.from_arrays(
            np.append(starts, len(words)), words.cast(pa.string())
        )
        calls = zip(
            np.where(is_common[starts], encode_common, encode_fallback),
            pc.binary_join(runs, "").to_pylist(),
        )
        ids = np.concatenate([encode(run) for encode, run in calls]).astype(np.int32)
        end_offsets = np.searchsorted(
            np.cumsum(token_sizes[ids]), np.cumsum(sizes), "right"
        )
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)

    return WordCache(
        encode_words, no_cut_before=bytes(token[0] for token in added_tokens.values())
    )
