"""Encode Arrow batches of texts word by word, caching results so repeated words are tokenized only once."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_LISTS = pa.list_(pa.int32())

# These limits bound per-task memory usage and do not affect results.
_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20

# Every whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def slice_by_size[Rows](
    values: Rows, sizes: np.ndarray, limit: int = _SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of ``values``, each with a total size of about ``limit``. No value is split."""
    split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        values[start:end] for start, end in pairwise([0, *split_indices, len(values)])
    )


class WordCache:
    """Caching encoder for tokenizers whose tokens never span the boundary before a word's leading space.

    Texts are split before each single space that is followed by neither whitespace nor a byte in
    ``no_cut_before``. ``encode_words`` maps an array of these words to an array of token id lists.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], no_cut_before: bytes = b""
    ):
        self._encode_words = encode_words
        self._opens_word = ~np.isin(
            np.arange(256), list(_WHITESPACE_LEAD_BYTES + no_cut_before)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, or an empty list for a null text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        slices = slice_by_size(texts, pc.binary_length(texts).to_numpy())
        return pa.concat_arrays(
            [self._encode_slice(text_slice) for text_slice in slices]
        )

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        words, first_word_indices = self._split(texts)
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a zero-copy array of all words and the word index at each text boundary."""
        _, offset_buffer, text_buffer = texts.buffers()
        text_offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(text_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
        is_word_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
        is_word_start[spaces] = (data[spaces - 1] != 0x20) & self._opens_word[
            data[spaces + 1]
        ]
        # Do not split at a text's last byte, since the byte after it belongs to the next text.
        is_word_start[text_offsets - text_offsets[0] - 1] = False
        is_word_start[text_offsets - text_offsets[0]] = True
        word_offsets = np.flatnonzero(is_word_start) + text_offsets[0]
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), text_buffer
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(cache_misses))]
            )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], ID_LISTS)
