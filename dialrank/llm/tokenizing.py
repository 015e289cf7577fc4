"""Encode a corpus as SentencePiece token ids and decode it back to text.

Texts are split into chunks between any two characters that are never adjacent within a piece. For
most vocabularies, the chunks are words and punctuation. Each distinct chunk in a batch is encoded
once, and workers cache the frequent ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialrank.llm import arrays
from dialrank.llm.batches import sanitize_utf8, with_arrow_columns
from dialrank.llm.piece_model import SPACE, PieceModel
from dialrank.llm.vocabularies import broadcast_vocabulary
from dialrank.operators.tasks import Columns

_NEIGHBOUR_SLOTS = 1 << 22
# Python's surrogateescape maps each invalid byte to a surrogate, whereas SentencePiece uses U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Tokenise each full text, adding ``token_ids``, ``n_tokens`` and ``decodes_exactly``.

    The ids match SentencePiece's own output, without BOS or EOS tokens. ``decodes_exactly`` is false
    only where the model is lossy, e.g. for a literal U+2581, which it treats as a space. An empty
    text has no ids; a null text has null ids and 0 tokens. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Existing columns with the same names
    are replaced.
    """
    model_broadcast = _validate_and_broadcast_model(docs.sparkSession, model_path)

    def encode_texts(texts: pa.Array) -> Columns:
        model = _load_model(model_broadcast.value)
        ids, offsets = _encode_batch(model, texts)
        return {
            "token_ids": pc.if_else(
                texts.is_valid(), arrays.to_arrow_lists(ids, offsets), None
            ),
            "n_tokens": np.diff(offsets),
            "decodes_exactly": pc.equal(
                _decode_batch(model, ids, offsets), texts
            ).fill_null(True),
        }

    schema = "token_ids array<int>, n_tokens long, decodes_exactly boolean"
    return with_arrow_columns(docs, encode_texts, schema, sanitize_utf8(text))


def decode(df: DataFrame, model_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Decode each list of token ids, adding or replacing the ``decoded`` column.

    A null list decodes to null. Control ids produce no output, null or out-of-range ids are treated
    as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    model_broadcast = _validate_and_broadcast_model(df.sparkSession, model_path)

    def decode_ids(id_lists: pa.Array) -> Columns:
        model = _load_model(model_broadcast.value)
        values, offsets = arrays.from_arrow_lists(id_lists)
        ids = values.fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < len(model.pieces)), ids, model.unknown_id)
        return {
            "decoded": pc.if_else(
                id_lists.is_valid(), _decode_batch(model, ids, offsets), None
            )
        }

    return with_arrow_columns(
        df, decode_ids, "decoded string", F.col(token_ids).cast("array<long>")
    )


@lru_cache(maxsize=2)
def _load_model(content: bytes) -> PieceModel:
    """Load the model, cached so that each worker builds the automaton only once."""
    return PieceModel(content)


def _validate_and_broadcast_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the model, loading it on the driver to fail fast if it is invalid."""
    model_broadcast = broadcast_vocabulary(spark, path)
    _load_model(model_broadcast.value)
    return model_broadcast


def _encode_batch(model: PieceModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pa.array(
        map(model.normalize, texts.fill_null("").to_pylist()), pa.string()
    )
    data, text_offsets = arrays.from_arrow_strings(normalized)
    chunk_offsets = _chunk_bounds(model, data, text_offsets)
    codes, chunks = arrays.factorize(arrays.to_arrow_strings(data, chunk_offsets))
    packed = list(map(model.packed_ids, chunks.to_numpy(zero_copy_only=False)))
    ids, offsets = arrays.take_rows(*arrays.unpack_rows(packed, np.int32), codes)
    offsets = offsets[np.searchsorted(chunk_offsets, text_offsets)]
    # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
    keep_mask = ids != model.unknown_id
    keep_mask[arrays.runs(~keep_mask, offsets)[0]] = True
    return ids[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]


def _chunk_bounds(
    model: PieceModel, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    char_starts = np.flatnonzero(data >> 6 != 0b10)
    is_boundary[char_starts[1:]] = _separable_pair_mask(model)[
        _neighbour_hashes(data.tobytes().decode())
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _neighbour_hashes(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points[:-1] * np.uint32(1021) + code_points[1:]) % np.uint32(
        _NEIGHBOUR_SLOTS
    )


@lru_cache(maxsize=2)
def _separable_pair_mask(model: PieceModel) -> np.ndarray:
    """Return a hash-indexed mask of the character bigrams that do not occur in any piece.

    Hash collisions are safe: they only cause a possible split to be skipped.
    """
    hashes = _neighbour_hashes("".join(model.ids))
    piece_starts = arrays.lengths_to_offsets(list(map(len, model.ids)))[1:-1]
    is_separable = np.ones(_NEIGHBOUR_SLOTS, bool)
    is_separable[np.delete(hashes, piece_starts - 1)] = False
    return is_separable


@lru_cache(maxsize=2)
def _build_decode_table(model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Build the id-to-bytes table: all regular forms, followed by their start-of-text forms."""
    initial_surfaces = [
        surface[1:] if model.drops_first_space and piece.startswith(SPACE) else surface
        for piece, surface in zip(model.pieces, model.surfaces)
    ]
    return arrays.unpack_rows(model.surfaces + initial_surfaces, np.uint8)


def _decode_batch(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    surfaces, surface_offsets = _build_decode_table(model)
    nonempty = np.flatnonzero(np.diff(surface_offsets)[ids])
    nonempty_offsets = np.searchsorted(nonempty, offsets)
    surface_ids = ids.astype(np.int64)
    surface_ids[nonempty[nonempty_offsets[:-1][np.diff(nonempty_offsets) > 0]]] += len(
        model.pieces
    )
    data, byte_offsets = arrays.take_rows(surfaces, surface_offsets, surface_ids)
    encoded = arrays.to_arrow_strings(data, byte_offsets[offsets]).view(pa.binary())
    return pa.array(map(_decode_utf8, encoded.to_pylist()), pa.string())


def _decode_utf8(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return encoded.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
