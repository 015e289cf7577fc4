"""Batch text metrics for the quality rules: repetition, Unicode script and tokeniser fertility."""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor

from dialrank.llm import arrays
from dialrank.llm.words import Words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Pre-tokenisation regex that byte-level BPE applies before merging.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WORDS = 3
# Capacity of each worker's word token cache, in 32-bit values.
_WORD_CACHE_SIZE = 6_000_000

_Encode = Callable[[list[str]], list[list[int]]]
_Tokeniser = tuple[_Encode, np.ndarray]


def compute_text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` metrics for each text."""
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    symbol_positions = np.flatnonzero(_IS_SYMBOL[words.data])
    return {
        "n_words": words.counts,
        "word_chars": arrays.sum_per_row(word_lengths, words.bounds),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_bounds)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = arrays.from_arrow_lists(pc.split_pattern(texts, "\n"))
    codes, distinct_lines = arrays.factorize(lines)
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )
    codes, counts, offsets = arrays.count_values_per_row(codes, offsets)
    return arrays.sum_per_row((counts - 1) * is_nonblank[codes], offsets)


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WORDS)
    text_word_hashes = arrays.mix64(words.owners << 32 | words.codes)
    ngram_codes, _ = arrays.factorize(
        arrays.hash_ngrams(text_word_hashes, _REPEAT_WORDS)[starts]
    )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return arrays.sum_per_row(is_repeated, words.bounds)


def detect_dominant_scripts(words: Words) -> pa.Array:
    """Return each text's most common word-initial script (e.g. LATIN), or null if it has none."""
    codes, initials = arrays.factorize(pc.utf8_slice_codeunits(words.distinct, 0, 1))
    names = [
        unicodedata.name(c, "") if c.isalpha() else "" for c in initials.to_pylist()
    ]
    scripts, script_ids = np.unique(
        ["", *(n.partition(" ")[0] for n in names)], return_inverse=True
    )
    counts = np.zeros((len(words.counts), len(scripts)), np.int64)
    np.add.at(
        counts.reshape(-1),
        words.owners * len(scripts) + script_ids[1:][codes[words.codes]],
        1,
    )
    counts[:, 0] = 0
    dominant_ids = counts.argmax(axis=1)
    return pa.array(scripts[dominant_ids].tolist(), pa.string(), mask=dominant_ids == 0)


class FertilityMeter:
    """Computes tokeniser fertility metrics.

    Each word is tokenised separately, as if preceded by a space, so text layout has no effect.

    ``content`` is a SentencePiece model or a tiktoken rank file. Fallback tokens are byte or
    unknown pieces for SentencePiece, and tokens containing a partial UTF-8 character for tiktoken.
    """

    def __init__(self, content: bytes, is_rank_file: bool) -> None:
        encode, self._is_fallback = (
            _load_tiktoken_tokeniser if is_rank_file else _load_sentencepiece_tokeniser
        )(content)
        self._known = _WordTokenCache(encode)

    def measure(self, words: Words, word_chars: np.ndarray) -> dict[str, pa.Array]:
        """Compute characters per token, fallback share and token entropy (in bits) for each text.

        All three metrics are null for a text with no tokens.
        """
        word_tokens = self._known.tokens(words.distinct, words.distinct_hashes)
        tokens, word_offsets = arrays.take_rows(*word_tokens, words.codes)
        tokens, counts, offsets = arrays.count_values_per_row(
            tokens, word_offsets[words.bounds]
        )
        n_tokens = arrays.sum_per_row(counts, offsets)
        divisor = np.maximum(n_tokens, 1)
        probs = counts / divisor[arrays.offsets_to_row_indices(offsets)]
        metrics = {
            "chars_per_token": word_chars / divisor,
            "fallback_share": arrays.sum_per_row(
                counts * self._is_fallback[tokens], offsets
            )
            / divisor,
            "token_entropy": arrays.sum_per_row(
                probs * np.log2(1 / probs), offsets, np.float64
            ),
        }
        return {
            name: pa.array(values, mask=n_tokens == 0)
            for name, values in metrics.items()
        }


class _WordTokenCache:
    """Caches the token ids of recently seen words in flat arrays, indexed by sorted word hashes."""

    def __init__(self, encode: _Encode) -> None:
        self._encode = encode
        self._forget()

    def tokens(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for distinct words, tokenising only the cache misses."""
        if len(self._tokens) + 4 * len(self._hashes) > _WORD_CACHE_SIZE:
            self._forget()
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_miss = positions == np.searchsorted(self._hashes, hashes[order], "right")
        self._learn(
            words.take(order[is_miss]), hashes[order[is_miss]], positions[is_miss]
        )
        row_indices = np.empty(len(order), np.int64)
        row_indices[order] = self._rows[positions + np.cumsum(is_miss) - is_miss]
        return arrays.take_rows(self._tokens, self._bounds, row_indices)

    def _learn(
        self, words: pa.Array, hashes: np.ndarray, positions: np.ndarray
    ) -> None:
        encoded = self._encode(words.to_numpy(zero_copy_only=False).tolist())
        tokens, offsets = arrays.from_arrow_lists(
            pa.array(encoded, pa.list_(pa.int32()))
        )
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._rows = np.insert(
            self._rows, positions, len(self._rows) + np.arange(len(words))
        )
        self._bounds = np.append(self._bounds, len(self._tokens) + offsets[1:])
        self._tokens = np.append(self._tokens, tokens)

    def _forget(self) -> None:
        self._hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._tokens, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)


def _load_sentencepiece_tokeniser(content: bytes) -> _Tokeniser:
    model = SentencePieceProcessor(model_proto=content)
    is_fallback = [
        model.is_byte(token) or model.is_unknown(token) for token in range(len(model))
    ]
    return partial(model.encode, num_threads=1), np.array(is_fallback)


def _load_tiktoken_tokeniser(content: bytes) -> _Tokeniser:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    encoding = tiktoken.Encoding(
        "fertility", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return (
        lambda words: [encoding.encode_ordinary(" " + word) for word in words],
        is_fallback,
    )
