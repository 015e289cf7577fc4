"""SentencePiece vocabulary loading and Viterbi segmentation."""

from __future__ import annotations

from array import array
from collections import defaultdict, deque
from collections.abc import Iterable
from functools import lru_cache
from math import inf

from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Protobuf field numbers and enum values used in the model file.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _USER_SYMBOLS = 3, 24, 31
_DUMMY_PREFIX, _TRIMS_SPACES = 3, 4
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 19
_REMEMBERED_TEXTS, _LONGEST_REMEMBERED = 1 << 18, 32


class PieceAutomaton:
    """An Aho-Corasick automaton whose states are the prefixes of the pieces.

    ``fail`` links a state to its longest proper suffix that is also a state, and ``output`` to the
    longest that is a complete piece. ``piece`` is the piece a state represents, if any.
    ``first_match`` is the state itself if it is a piece, or else its output link. State 0 is the root.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        self.moves: list[dict[str, int]] = [{}]
        self.piece: list[str | None] = [None]
        for piece in pieces:
            state = 0
            for character in piece:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.piece.append(None)
            self.piece[state] = piece

        self.fail, self.output = [0] * len(self.moves), [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            for character, child in self.moves[state].items():
                suffix = self.fail[child] = self.step(self.fail[state], character)
                self.output[child] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(child)
        self.first_match = [
            n if state_piece else self.output[n]
            for n, state_piece in enumerate(self.piece)
        ]

    def step(self, state: int, character: str) -> int:
        while state and character not in self.moves[state]:
            state = self.fail[state]
        return self.moves[state].get(character, 0)


class PieceModel:
    """A unigram or BPE model. The SentencePiece library only reads the file and normalises text."""

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        model_fields = _fields(model_proto)
        trainer, normalizer = (
            _fields(model_fields.get(n, b"")) for n in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        has_unsupported_options = _USER_SYMBOLS in trainer or trainer.get(
            _SPACE_AS_SUFFIX
        )
        if model_type not in (_UNIGRAM, _BPE) or has_unsupported_options:
            raise ValueError(
                "expected a unigram or BPE model with no user symbols or space suffix"
            )
        self.merges_pairs = model_type == _BPE
        self.drops_first_space = any(
            normalizer.get(n, 1) for n in (_DUMMY_PREFIX, _TRIMS_SPACES)
        )
        self.normalize = processor.normalize
        self.unknown_id = processor.unk_id()

        self.pieces = [
            processor.id_to_piece(piece_id) for piece_id in range(len(processor))
        ]
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces = [b""] * len(processor)
        for piece_id, piece in enumerate(self.pieces):
            if processor.is_byte(piece_id):
                self.surfaces[piece_id] = bytes.fromhex(piece[3:-1])
                self.byte_ids[self.surfaces[piece_id][0]] = piece_id
            elif processor.is_unknown(piece_id):
                self.surfaces[piece_id] = processor.decode([piece_id]).encode()
            elif not processor.is_control(piece_id):
                self.surfaces[piece_id] = piece.replace(SPACE, " ").encode()
                if not processor.is_unused(piece_id):
                    self.ids[piece] = piece_id
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY

        # Include the pieces' individual characters so that every non-root state has a match.
        self._automaton = PieceAutomaton([*self.ids, *sorted(set("".join(self.ids)))])
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_tested = 0
        self._remembered_ids = lru_cache(_REMEMBERED_TEXTS)(self._packed_ids)

    def segment(self, text: str) -> list[str]:
        """Return the best segmentation of normalised text into pieces and unknown characters.

        In a single pass, the automaton finds the pieces ending at each position, and each relaxes
        that position's best score. BPE scores are merge priorities, so for a BPE model two pieces
        may only be adjacent if merging would leave them separate. Exactly one path satisfies this
        constraint, and it equals the result of applying BPE merges to the whole text.
        """
        automaton = self._automaton
        pair_cache = self._may_follow
        is_bpe = self.merges_pairs
        transitions = automaton.moves
        pieces = automaton.piece
        output = automaton.output
        best_scores, last_pieces, state = [0.0], [""], 0
        for character in text:
            state = transitions[state].get(character) or automaton.step(
                state, character
            )
            match = automaton.first_match[state]
            top_score = -inf if match else best_scores[-1] + self.unknown_score
            top_piece = character
            while match:
                piece, match = pieces[match], output[match]
                start = -len(piece)
                if is_bpe:
                    is_allowed = pair_cache[piece].get(last_pieces[start])
                    if is_allowed is None:
                        is_allowed = self._test_pair(last_pieces[start], piece)
                    if not is_allowed:
                        continue
                    match = 0
                score = best_scores[start] + self.scores.get(piece, self.unknown_score)
                if score > top_score:
                    top_score, top_piece = score, piece
            best_scores.append(top_score)
            last_pieces.append(top_piece)

        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    def packed_ids(self, text: str) -> bytes:
        """Encode normalised text as packed 32-bit IDs, with byte fallback for unknown characters."""
        is_cacheable = len(text) <= _LONGEST_REMEMBERED
        return self._remembered_ids(text) if is_cacheable else self._packed_ids(text)

    def _packed_ids(self, text: str) -> bytes:
        ids = array("i")
        for piece in self.segment(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self.unknown_id)
        return ids.tobytes()

    def _test_pair(self, left: str, right: str) -> bool:
        self._pairs_tested += 1
        if self._pairs_tested % _PAIR_CACHE_SIZE == 0:
            self._may_follow.clear()
        return self._may_follow[right].setdefault(left, self._stay_apart(left, right))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` yields exactly these two pieces."""
        symbols = list(left + right)
        get_score = self.scores.get
        while len(symbols) > 1:
            merge_scores = [
                get_score(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message and return the last value for each field number."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    fields = {}
    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            fields[field_number], offset = (
                message[offset : offset + size],
                offset + size,
            )
    return fields
