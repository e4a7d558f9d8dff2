"""SentencePiece encoding and decoding of text columns.

The ``sentencepiece`` library is only used to load the model and normalize text. Segmentation is
implemented in ``lattice`` and produces the same token IDs as the library, with one exception: unigram
scores are summed in double precision here, so a better segmentation is chosen when the library misses
it due to rounding.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from feescope.llm.lattice import PieceLattice
from feescope.llm.words import ID_LISTS, WordCache, slice_by_size

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class PieceCodec:
    """Encode and decode text with a BPE or unigram model, read on the driver and broadcast to executors.

    Nulls propagate, empty text encodes to an empty array, and an empty array decodes to empty text. Text
    is never truncated, and each row is encoded independently of other rows and columns. With byte
    fallback and no normalization, the round trip is lossless, except that U+2581 decodes to a space.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        self._model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs, without BOS or EOS tokens."""
        return self._column_function(_build_encoder, "array<int>")(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to text.

        Control tokens are dropped, null and invalid IDs decode as the unknown token, and invalid UTF-8
        bytes are replaced with U+FFFD.
        """
        return self._column_function(_build_decoder, "string")(ids)

    def encode_documents(self, documents: DataFrame) -> DataFrame:
        """Encode each row, returning doc_id, ids, n_tokens and round_trip.

        ``round_trip`` is true if the IDs decode to the original text. A single Python worker encodes and
        decodes one slice at a time, which uses far less memory than chaining ``encode`` and ``decode``.
        """
        model_broadcast = self._model

        def encode_and_check(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = None
            for batch in batches:
                if model is None:
                    model = SentencePieceProcessor(model_proto=model_broadcast.value)
                    encode = _build_encoder(model)
                    decode = _build_decoder(model)
                for part in slice_by_size(
                    batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy()
                ):
                    ids = encode(part["text"])
                    round_trip = pc.equal(decode(ids), part["text"]).fill_null(True)
                    columns = [
                        part["doc_id"],
                        ids,
                        ids.value_lengths().cast(pa.int64()),
                        round_trip,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "ids", "n_tokens", "round_trip"]
                    )

        texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
        return texts.mapInArrow(encode_and_check, schema)

    def _column_function(
        self, factory: Callable, return_type: str
    ) -> Callable[[Column], Column]:
        model_broadcast = self._model

        @arrow_udf(return_type)
        def sentence_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            convert = None
            for batch in batches:
                convert = convert or factory(
                    SentencePieceProcessor(model_proto=model_broadcast.value)
                )
                yield convert(batch)

        return sentence_pieces


def _build_encoder(model: SentencePieceProcessor) -> Callable[[pa.Array], pa.Array]:
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_reserved(i) for is_reserved in reserved_checks)
    ]
    vocabulary = [piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids)]
    lattice = PieceLattice(
        vocabulary, model.get_score(ids), merges=not _is_unigram(model)
    )
    piece_ids = pa.array([[i] for i in ids], ID_LISTS)
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    has_byte_fallback = model.is_byte(byte_ids[0])

    def encode_words(words: pa.Array) -> pa.Array:
        paths, oov_chars = lattice.segment(words.to_pylist())
        oov_ids = [
            [byte_ids[b] for b in c.encode()] if has_byte_fallback else [model.unk_id()]
            for c in oov_chars
        ]
        path_ids = pa.concat_arrays([piece_ids, pa.array(oov_ids, ID_LISTS)]).take(
            paths.values
        )
        return pa.ListArray.from_arrays(
            path_ids.offsets.take(paths.offsets), path_ids.values
        )

    has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocabulary)
    encode_normalized = (
        encode_words if has_multiword_pieces else WordCache(encode_words).encode
    )

    def encode_slice(texts: pa.Array) -> pa.Array:
        normalized = [
            model.normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        encoded = encode_normalized(pa.array(normalized, pa.large_string()))
        if not has_byte_fallback:
            encoded = _collapse_unknown_runs(model.unk_id(), encoded)
        return pa.ListArray.from_arrays(
            encoded.offsets, encoded.values, mask=texts.is_null()
        )

    return lambda texts: _map_slices(encode_slice, texts, pc.binary_length(texts))


def _build_decoder(model: SentencePieceProcessor) -> Callable[[pa.Array], pa.Array]:
    def id_to_bytes(token_id: int) -> bytes:
        if model.is_byte(token_id):
            return bytes([int(model.id_to_piece(token_id)[1:-1], 16)])
        if model.is_control(token_id) or model.is_unknown(token_id):
            return model.decode([token_id]).encode()
        return model.id_to_piece(token_id).replace(_SPACE_MARK, " ").encode()

    piece_bytes = pa.array([id_to_bytes(i) for i in range(len(model))], pa.binary())
    dummy_prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = piece_bytes.take(
            np.where((ids >= 0) & (ids < len(piece_bytes)), ids, model.unk_id())
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), b""
        ).to_pylist()
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace") for text in joined
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    return lambda id_lists: _map_slices(
        decode_slice, id_lists, pc.multiply(id_lists.value_lengths(), 4)
    )


def _map_slices(
    convert: Callable[[pa.Array], pa.Array], values: pa.Array, sizes: pa.Array
) -> pa.Array:
    return pa.concat_arrays(
        [convert(part) for part in slice_by_size(values, sizes.fill_null(0).to_numpy())]
    )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Return whether this is a unigram model.

    The library does not expose the model type, but only unigram models support n-best encoding.
    """
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _collapse_unknown_runs(unknown_id: int, id_lists: pa.Array) -> pa.Array:
    """Collapse consecutive unknown tokens in each list into one, for models without byte fallback."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(
        np.cumsum(keep_mask)[offsets] - 1, ids[keep_mask[:-1]]
    )
