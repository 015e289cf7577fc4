"""Tokenising texts with a byte-level BPE and a SentencePiece model side by side."""

from __future__ import annotations

import os
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dialrank.llm import arrays
from dialrank.llm.memo import LfuCache
from dialrank.llm.words import PretokenizedTexts

IDS = pa.list_(pa.int32())

_SPACE, _SPACE_MARK = ord(" "), "▁"
_WORD_TYPE = pa.struct({"a": IDS, "b": IDS, "is_faithful": pa.bool_()})
_WORD_CACHE_BYTES = 32 << 20
_WORDS_PER_BATCH = 2048


class Tokens(NamedTuple):
    """Token ids, and the bounds of the texts or windows that they belong to."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> Tokens:
        ids, bounds = arrays.from_arrow_lists(lists)
        return cls(ids.to_numpy(), bounds)

    def take(self, rows: np.ndarray) -> Tokens:
        return Tokens(*arrays.take_rows(*self, rows))


class TokenByteTable:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, entries: list[bytes]) -> None:
        self._entries = pa.array(entries, pa.binary())
        self.lengths = np.array([len(entry) for entry in entries], np.int32)
        self.opens_with_space = np.array([entry.startswith(b" ") for entry in entries])

    def joined(self, tokens: Tokens) -> pa.Array:
        return pc.binary_join(
            arrays.to_arrow_lists(self._entries.take(tokens.ids), tokens.bounds), b""
        )


class TokenizerPair:
    """Side A is a byte-level BPE, given as JSON, and side B a SentencePiece model.

    Both see a space before the text, and take the names of special tokens as plain text. Neither
    merges across a single space between two words, so a text's tokens are exactly those of its
    words, and each word is tokenised only once.
    """

    def __init__(self, byte_merges: bytes, piece_model: bytes) -> None:
        # A task has one core, but the library would start a thread for each of the host's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_buffer(byte_merges)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        entries = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(self._b)
        splits_words = getattr(self._a.pre_tokenizer, "use_regex", False)
        if not splits_words or any(b" " in piece.lstrip(b" ") for piece in entries[1]):
            raise ValueError(
                "vocabularies with tokens that span several words cannot be aligned"
            )
        self.spellings = [TokenByteTable(side) for side in entries]
        self._known = LfuCache(_WORD_TYPE, _WORD_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> list[Tokens]:
        """Each side's ids. A text has none unless both sides spell exactly a space and the text."""
        words = PretokenizedTexts(texts)
        codes, bounds, keys = (
            words.codes,
            words.bounds,
            words.distinct.cast(pa.binary()),
        )
        known = self._known.recall(
            keys, lambda new: self._words(words.distinct.take(new))
        )

        is_faithful = known.field("is_faithful").to_numpy(zero_copy_only=False)
        lengths = np.diff(bounds) * (
            arrays.sum_per_row(~is_faithful[codes], bounds) == 0
        )
        codes, bounds = codes[
            arrays.concat_ranges(bounds[:-1], lengths)
        ], arrays.lengths_to_offsets(lengths)
        sides = (Tokens.of(known.field(side)).take(codes) for side in "ab")
        return [Tokens(side.ids, side.bounds[bounds]) for side in sides]

    def _words(self, words: pa.Array) -> pa.Array:
        spelled = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            spelled[at : at + _WORDS_PER_BATCH]
            for at in range(0, len(words), _WORDS_PER_BATCH)
        )
        encoded = (
            self._a.encode_batch_fast(some, add_special_tokens=False)
            for some in batches
        )
        a = pa.array([word.ids for some in encoded for word in some], IDS)
        b = pa.array(self._b.encode([word[1:] for word in spelled], num_threads=1), IDS)
        matches = (
            pc.equal(spelling.joined(Tokens.of(ids)), words.cast(pa.binary()))
            for spelling, ids in zip(self.spellings, (a, b))
        )
        return pa.StructArray.from_arrays([a, b, pc.and_(*matches)], fields=_WORD_TYPE)


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Visible Latin-1 characters stand for their own bytes, and those from U+0100 for the rest."""
    stand_ins = count(0x100)
    byte_of = {
        chr(
            byte if chr(byte).isprintable() and byte != _SPACE else next(stand_ins)
        ): byte
        for byte in range(256)
    }
    entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(byte_of[character] for character in entry) for entry in entries]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def spelled(token: int) -> bytes:
        piece = model.id_to_piece(token)
        if model.is_byte(token):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    return [spelled(token) for token in range(len(model))]
