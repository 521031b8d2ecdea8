"""State machines for byte-level BPE: an encoder from bytes to tokens, and a streaming decoder from tokens to text.

No merge crosses a token boundary, so the bytes on either side are encoded independently (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). A nondeterministic transducer can therefore encode by choosing a candidate start
for the current token and following it through the vocabulary trie. The deterministic form tracks all candidates at
once and emits a token as soon as they agree on it, with lookahead bounded by the vocabulary. That form is far too
large to build in full, so merges are compiled into arcs (transitions) lazily, on first use.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_END_MARKER = 256
_NO_MERGE = 1 << 62
# One vectorized step over all pieces costs about as much as this many scalar steps.
_MIN_VECTORIZED_BATCH = 32
_BYTES = [bytes([byte]) for byte in range(256)]


class Transducer:
    """Encodes the bytes of a piece of text, followed by an end marker, as token ids. A token's id is its merge rank.

    A state is identified by its pending bytes. Up to ``most_arcs`` arcs are cached, at about 150 bytes each; when the
    cache is full, it is cleared and arcs are rebuilt on demand.
    """

    def __init__(self, tokens: Sequence[bytes], pattern: str, most_arcs: int = 750_000):
        self._ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._trie = {token[: n + 1] for token in tokens for n in range(len(token))}
        self._tokens = tokens
        self._listed = pa.array(tokens, pa.binary())
        self._split = regex.compile(pattern).findall
        self._most_arcs = most_arcs
        self._forget()

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text, encoding each match of the split pattern independently."""
        pieces, offsets = [], [0]
        for text in texts:
            pieces += self._split(text)
            offsets.append(len(pieces))
        dict_encoded = (
            pa.array(pieces, pa.string()).cast(pa.binary()).dictionary_encode()
        )
        distinct = dict_encoded.dictionary
        batch_size = self._most_arcs // 4
        ids = pa.concat_arrays(
            self._run(distinct[i : i + batch_size])
            for i in range(0, len(distinct) + 1, batch_size)
        )
        # A piece that exactly matches a vocabulary entry is one token, even if no merges produce it.
        vocab_ids = pc.index_in(distinct, self._listed)
        ids = pc.if_else(
            vocab_ids.is_valid(),
            pa.ListArray.from_arrays(np.arange(len(vocab_ids) + 1), vocab_ids),
            ids,
        )
        return _regroup_lists(ids.take(dict_encoded.indices), offsets)

    def _run(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode all pieces in vectorized one-byte steps, finishing the longest few with a scalar loop."""
        ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        data = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), b"")[
            0
        ].as_buffer()
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype(np.int16), ends, _END_MARKER
        )
        offsets = np.append(0, ends + np.arange(1, len(ends) + 1))
        # A piece has no more tokens than bytes, so the output buffer can reuse the input offsets.
        output = np.full(len(symbols), -1, np.int32)
        read_pos, write_pos, states = (
            offsets[:-1],
            offsets[:-1],
            np.zeros(len(pieces), np.int64),
        )
        while len(read_pos) >= _MIN_VECTORIZED_BATCH:
            current_symbols = symbols[read_pos]
            states, id_starts, counts = self._follow(states, current_symbols).T
            for i in range(counts.max()):
                emitting = counts > i
                output[write_pos[emitting] + i] = np.frombuffer(self._ids, np.int32)[
                    id_starts[emitting] + i
                ]
            active = current_symbols != _END_MARKER
            read_pos, write_pos, states = (
                read_pos[active] + 1,
                (write_pos + counts)[active],
                states[active],
            )
        stops = offsets[np.searchsorted(offsets, read_pos, side="right")]
        for pending, start, stop, pos in zip(
            [self._held[state] for state in states], read_pos, stops, write_pos
        ):
            ids = self._walk(pending, memoryview(symbols[start:stop]))
            output[pos : pos + len(ids)] = ids
        used = np.flatnonzero(output >= 0)
        return pa.ListArray.from_arrays(np.searchsorted(used, offsets), output[used])

    def _walk(self, pending: bytes, symbols: Iterable[int]) -> array:
        """Encode the rest of one piece, starting from the state with the given pending bytes."""
        state, ids = self._state(pending), array("i")
        for symbol in symbols:
            arc = self._leaves.item(
                self._branches.item(state, symbol >> 4), symbol & 15
            )
            if not arc:
                [state] = self._make_room(np.array([state])).tolist()
                arc = self._add_arc(state, symbol)
            state, id_start, count = self._arcs[arc].tolist()
            ids += self._ids[id_start : id_start + count]
        return ids

    def _forget(self) -> None:
        # Arcs are sparse, so they are indexed by a two-level table, one nibble per level. Index 0 means "not built".
        self._branches = np.zeros((self._most_arcs, 17), np.int32)
        self._leaves = np.zeros((self._most_arcs, 16), np.int32)
        self._arcs = np.zeros((self._most_arcs, 3), np.int32)
        self._n_leaves = self._n_arcs = 0
        self._numbers = {b"": 0}
        self._held = [b""]
        self._ids, self._first_id = array("i"), array("i", [0, 0])

    def _make_room(self, states: np.ndarray) -> np.ndarray:
        """Clear the cache if it cannot fit one more arc per given state; return the states' possibly new ids."""
        if max(self._n_arcs, len(self._held)) + len(states) < self._most_arcs:
            return states
        buffers = [self._held[state] for state in states.tolist()]
        self._forget()
        return np.array([self._state(pending) for pending in buffers])

    def _follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the arc for each state and symbol: its target state, and its output offset and length in ``_ids``."""
        states = self._make_room(states)
        arcs = self._leaves[self._branches[states, symbols >> 4], symbols & 15]
        if not arcs.all():
            missing = np.flatnonzero(arcs == 0)
            pairs, inverse = np.unique(
                states[missing].astype(np.int64) << 9 | symbols[missing],
                return_inverse=True,
            )
            arcs[missing] = np.array(
                [self._add_arc(*divmod(pair, 512)) for pair in pairs.tolist()]
            )[inverse]
        return self._arcs[arcs]

    def _add_arc(self, state: int, symbol: int) -> int:
        pending = self._held[state]
        emitted, pending = (
            (self._guess(pending), b"")
            if symbol == _END_MARKER
            else self._settle(pending + _BYTES[symbol])
        )
        if not self._branches[state, symbol >> 4]:
            self._branches[state, symbol >> 4] = self._n_leaves = self._n_leaves + 1
        self._leaves[self._branches[state, symbol >> 4], symbol & 15] = self._n_arcs = (
            self._n_arcs + 1
        )
        # One candidate always starts a token at this byte, so the output is a prefix of the source state's tokens.
        self._arcs[self._n_arcs] = (
            self._state(pending),
            self._first_id[state],
            len(emitted),
        )
        return self._n_arcs

    def _settle(self, pending: bytes) -> tuple[array, bytes]:
        """Run one subset construction step: return the live candidates' common token prefix and the remaining bytes."""
        prefix, *others = (
            self._guess(pending[:start])
            for start in range(len(pending))
            if pending[start:] in self._trie
        )
        for candidate in others:
            while candidate[: len(prefix)] != prefix:
                prefix.pop()
        return prefix, pending[sum(len(self._tokens[token]) for token in prefix) :]

    def _guess(self, pending: bytes) -> array:
        """Return the token ids of the pending bytes, assuming they end at a token boundary."""
        state = self._state(pending)
        return self._ids[self._first_id[state] : self._first_id[state + 1]]

    def _state(self, pending: bytes) -> int:
        state = self._numbers.setdefault(pending, len(self._held))
        if state == len(self._held):
            self._held.append(pending)
            self._ids.extend(self._merged(pending))
            self._first_id.append(len(self._ids))
            if state == len(self._branches):
                self._branches = np.vstack(
                    [self._branches, np.zeros_like(self._branches)]
                )
        return state

    def _merged(self, pending: bytes) -> list[int]:
        parts = [_BYTES[byte] for byte in pending]
        while ranks := [
            self._ranks.get(left + right, _NO_MERGE) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self._ranks[part] for part in parts]


def _regroup_lists(lists: pa.ListArray, offsets: Sequence[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _utf8_step(remaining: int, byte: int) -> int:
    """Advance the UTF-8 decoder by one byte and return the number of continuation bytes still expected."""
    if 0x80 <= byte < 0xC0:
        return max(remaining - 1, 0)
    return (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte <= 0xF4 else 0


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering incomplete UTF-8 sequences.

    Malformed bytes and unknown ids become U+FFFD. The output does not depend on how the ids are chunked across calls.
    """

    def __init__(self, tokens: Sequence[bytes]):
        replacement = "�".encode()
        self._tokens = np.array(
            [*(token or replacement for token in tokens), replacement], dtype=object
        )
        self._held = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode the next chunk of ids and return the completed characters."""
        clipped_ids = np.clip(np.asarray(ids, np.int64), -1, len(self._tokens) - 1)
        data = self._held + b"".join(self._tokens[clipped_ids].tolist())
        # Any leading byte resets the decoder, so its state depends only on the last three bytes.
        remaining, char_start = 0, len(data)
        for position in range(max(len(data) - 3, 0), len(data)):
            remaining = _utf8_step(remaining, data[position])
            if data[position] >= 0xC0:
                char_start = position
        complete_len = char_start if remaining else len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder; an incomplete character becomes U+FFFD."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
