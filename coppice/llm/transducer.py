"""State machines for byte-level BPE: a byte-to-token transducer and a streaming UTF-8 decoder."""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]

# Well-formed UTF-8 (Unicode, table 3-7): lead byte range, second byte range, and sequence length.
UTF8_FORMS = (
    (range(0xC2, 0xE0), range(0x80, 0xC0), 2),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), 3),
    (range(0xE1, 0xED), range(0x80, 0xC0), 3),
    (range(0xED, 0xEE), range(0x80, 0xA0), 3),
    (range(0xEE, 0xF0), range(0x80, 0xC0), 3),
    (range(0xF0, 0xF1), range(0x90, 0xC0), 4),
    (range(0xF1, 0xF4), range(0x80, 0xC0), 4),
    (range(0xF4, 0xF5), range(0x80, 0x90), 4),
)
CONTINUATION_BYTES = range(0x80, 0xC0)
LEAD_BYTE_RULES = {
    lead: (second_range, length - 1)
    for lead_range, second_range, length in UTF8_FORMS
    for lead in lead_range
}


class Transducer:
    """Encodes a piece of text byte by byte, emitting each token as soon as no later byte can change it.

    The state is the bytes read but not yet emitted. Regardless of later input, the token containing the latest
    byte must start at a position where the rest of the state is a token prefix, and the bytes before that position
    tokenize as they would in isolation. Each such position is one path of a nondeterministic transducer. A
    deterministic transition emits the tokens common to all paths, so the lookahead is bounded by the merge table.

    Transitions are built lazily and cached. The cache is cleared when it reaches ``max_transitions`` entries.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 300_000):
        self.ranks = ranks
        self.max_transitions = max_transitions
        self.beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self.transitions: dict[bytes, tuple[tuple[int, ...], bytes]] = {}
        self._boundaries = lru_cache(max_transitions // 8)(self._merge)

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for ``piece``. A piece that is in the vocabulary encodes to a single token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        token_ids = []
        state = b""
        get_transition = self.transitions.get
        for byte in piece:
            pending = state + SINGLE_BYTES[byte]
            emitted, state = get_transition(pending) or self._add_transition(pending)
            token_ids += emitted
        token_ids += self._ids(state, self._boundaries(state))
        return token_ids

    def _add_transition(self, pending: bytes) -> tuple[tuple[int, ...], bytes]:
        first_path, *other_paths = [
            self._boundaries(pending[:i])
            for i in range(len(pending))
            if pending[i:] in self.beginnings
        ]
        common_boundaries = sorted(set(first_path).intersection(*other_paths))
        if len(self.transitions) >= self.max_transitions:
            self.transitions.clear()
        transition = self.transitions[pending] = (
            tuple(self._ids(pending, common_boundaries)),
            pending[common_boundaries[-1] :],
        )
        return transition

    def _ids(self, data: bytes, boundaries) -> list[int]:
        return [self.ranks[data[start:end]] for start, end in pairwise(boundaries)]

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Return the BPE token boundaries of a short byte string, merging the leftmost lowest-rank pair first."""
        get_rank = self.ranks.get
        boundaries = list(range(len(data) + 1))
        pair_ranks = [get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
        while pair_ranks and (min_rank := min(pair_ranks)) < math.inf:
            i = pair_ranks.index(min_rank)
            del boundaries[i + 1], pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(
                    data[boundaries[i - 1] : boundaries[i + 1]], math.inf
                )
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(
                    data[boundaries[i] : boundaries[i + 2]], math.inf
                )
        return tuple(boundaries)


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, handling tokens that end in the middle of a character.

    An incomplete character (at most three bytes) is buffered. Invalid sequences are replaced with U+FFFD.
    """

    def __init__(self):
        self.unfinished = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the newly completed characters."""
        data = self.unfinished + data
        # UTF-8 is self-synchronizing, so the last three bytes determine the final decoder state.
        expected_range = ()
        num_missing = 0
        num_buffered = 0
        for byte in data[-3:]:
            if num_missing and byte in expected_range:
                expected_range = CONTINUATION_BYTES
                num_missing = num_missing - 1
                num_buffered = num_buffered + 1
            else:
                (expected_range, num_missing), num_buffered = (
                    LEAD_BYTE_RULES.get(byte, ((), 0)),
                    1,
                )
        complete_length = len(data) - (num_buffered if num_missing else 0)
        self.unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self.unfinished = self.unfinished, b""
        return remaining.decode(errors="replace")
