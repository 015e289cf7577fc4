"""Split a batch of texts into words, stored as flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialrank.llm import arrays

_NOT_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IN_TERM = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_SPACE = ord(" ")
# The UTF-8 lead bytes of all characters that any tokenizer might treat as whitespace.
_MAY_START_WHITESPACE = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class Words:
    """The words of each text, in order, split on ASCII whitespace. A null text has no words.

    ``bounds`` holds each text's word offsets, and ``starts`` and ``ends`` are byte offsets into
    ``data``. Words are dictionary-encoded (word ``i`` is ``distinct[codes[i]]``), so expensive
    operations run once per distinct word.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = arrays.from_arrow_strings(texts)
        is_word_byte = self._inside(self.data)
        self.starts, self.ends = arrays.runs(is_word_byte, self.text_bounds)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        words = arrays.to_arrow_strings(
            self.data[is_word_byte], arrays.lengths_to_offsets(self.ends - self.starts)
        )
        self.codes, self.distinct = arrays.factorize(words)

    @staticmethod
    def _inside(data: np.ndarray) -> np.ndarray:
        return _NOT_WHITESPACE[data]

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return arrays.offsets_to_row_indices(self.bounds)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across batches."""
        return arrays.hash_strings(self.distinct)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.distinct_hashes[self.codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within a text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - size + 1, 0)
        )

    def character_spans(
        self, word_start: np.ndarray, word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point offsets of the words ``word_start:word_end`` within their text."""
        continuation_positions = np.flatnonzero(self.data >> 6 == 0b10)
        byte_offsets = (
            self.text_bounds[self.owners[word_start]],
            self.starts[word_start],
            self.ends[word_end - 1],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_positions, offset)
            for offset in byte_offsets
        )
        return start - text_start, end - text_start


class Terms(Words):
    """Lowercased words, split on punctuation as well as whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        lowercase_codes, self.distinct = arrays.factorize(pc.utf8_lower(self.distinct))
        self.codes = lowercase_codes[self.codes]

    @staticmethod
    def _inside(data: np.ndarray) -> np.ndarray:
        is_word_byte = _IN_TERM[data]
        lead_positions = np.flatnonzero(data >= 0xC2)
        prefixes = data[lead_positions].astype(np.int64) << 8 | data[lead_positions + 1]
        # The UTF-8 prefixes of Latin-1 symbols, and of general and CJK punctuation.
        symbol_starts = lead_positions[prefixes >> 8 == 0xC2]
        punct_starts = lead_positions[np.isin(prefixes, (0xE280, 0xE281, 0xE380))]
        is_word_byte[symbol_starts[:, None] + np.arange(2)] = False
        is_word_byte[punct_starts[:, None] + np.arange(3)] = False
        return is_word_byte


class PretokenizedTexts:
    """Texts prefixed with a space and split into pre-tokens before each single space and its word.

    The split is lossless and no tokenizer merges across it, so a text's tokens are those of its
    pre-tokens. Pre-token ``i`` is ``distinct[codes[i]]``, and ``bounds`` holds each text's pre-token
    offsets. Null and empty texts have no pre-tokens.
    """

    def __init__(self, texts: pa.Array) -> None:
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        data, text_offsets = arrays.from_arrow_strings(
            pc.if_else(pc.equal(prefixed, " "), "", prefixed)
        )
        is_start = data == _SPACE
        is_start &= ~np.roll(is_start, 1) & ~np.roll(_MAY_START_WHITESPACE[data], -1)
        is_start[text_offsets[text_offsets < len(data)]] = True
        starts = np.flatnonzero(is_start)
        self.bounds = np.searchsorted(starts, text_offsets)
        pretokens = arrays.to_arrow_strings(data, np.append(starts, len(data)))
        self.codes, self.distinct = arrays.factorize(pretokens)
