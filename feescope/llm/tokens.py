"""Tokenize documents into chunks of token ids using a ``tokenizers`` vocabulary file."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from feescope.llm.vocabulary import Vocabulary


class ChunkingTokenizer:
    """Tokenizes documents, packing token ids as uint16 if the vocabulary allows and as uint32 otherwise."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._vocabulary = Vocabulary.read(tokenizer_file)
        self._end_id = end_id
        self._id_type = np.dtype(
            "<u2" if max(end_id, self._vocabulary.largest_id) < 1 << 16 else "<u4"
        )

    def cut(self, documents: DataFrame, max_length: int) -> DataFrame:
        """Return doc_id, start, length, doc_tokens and packed_ids for each chunk of up to ``max_length`` tokens."""
        broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
            vars(self._vocabulary)
        )
        chunk_batch = partial(
            _chunk_batch,
            end_id=self._end_id,
            id_type=self._id_type,
            max_length=max_length,
        )

        def chunk_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encode = None
            for batch in batches:
                encode = encode or Vocabulary(**broadcast_vocabulary.value).encoder()
                yield chunk_batch(batch["doc_id"], encode(batch["text"].fill_null("")))

        return documents.select(
            col("doc_id").cast("long"), col("text").cast("string")
        ).mapInArrow(
            chunk_partition,
            "doc_id long, start long, length long, doc_tokens long, packed_ids binary",
        )

    def unpack(self, packed_ids: Column) -> Column:
        """Decode packed token ids into an array of integers."""
        id_type = self._id_type

        @arrow_udf("array<int>")
        def unpack_ids(packed: pa.Array) -> pa.Array:
            ids = np.frombuffer(b"".join(packed.to_pylist()), id_type).astype(np.int32)
            end_offsets = (
                np.cumsum(pc.binary_length(packed).to_numpy()) // id_type.itemsize
            )
            return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)

        return unpack_ids(packed_ids)


def _chunk_batch(
    doc_ids: pa.Array,
    encoded: pa.Array,
    end_id: int,
    id_type: np.dtype,
    max_length: int,
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy().astype(id_type), offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    n_chunks = -(-doc_tokens // max_length)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_chunks)
    start = (
        np.arange(len(doc_indices)) - (np.cumsum(n_chunks) - n_chunks)[doc_indices]
    ) * max_length
    length = np.minimum(doc_tokens[doc_indices] - start, max_length)
    byte_offsets = (np.append(0, np.cumsum(length)) * id_type.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, *map(pa.py_buffer, (byte_offsets, ids))]
    )
    return pa.record_batch(
        [doc_ids.take(doc_indices), start, length, doc_tokens[doc_indices], packed],
        names=["doc_id", "start", "length", "doc_tokens", "packed_ids"],
    )
