"""State machines for byte-level BPE: an encoder from bytes to token ids and a streaming UTF-8 decoder."""

import marshal
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.batches import get_bytes_and_offsets
from cohortlens.llm.words import concat_ranges

# A candidate parse of the input so far: the token ids not yet emitted and the prefix of the next token.
ParseHypothesis = tuple[tuple[int, ...], bytes]

MAX_ARCS = 750_000

_START_STATE: tuple[ParseHypothesis, ...] = (((), b""),)
# Sentinel input symbol that follows the last byte of a piece.
_END_OF_INPUT = 256
# Limits for vectorized encoding: pieces per batch and bytes per piece.
_ABREAST, _SHORT_PIECE = 8_192, 32
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class _ArcTable:
    """Compact open-addressing hash table of arcs that supports vectorized lookups. Arc ids start at 1."""

    def __init__(self, capacity: int) -> None:
        self.size = 0
        self._slots = np.zeros(2 << capacity.bit_length(), np.int32)
        self._keys, self.targets, self.output_ends = np.zeros(
            (3, capacity + 1), np.int32
        )
        self.output = array("I")

    def add(self, key: int, target: int, output_ids: tuple[int, ...]) -> int:
        """Insert an arc and return its id. The key must not already be in the table."""
        self.size += 1
        self.output.extend(output_ids)
        self._slots[self._slot_of(key)] = self.size
        self._keys[self.size], self.targets[self.size], self.output_ends[self.size] = (
            key,
            target,
            len(self.output),
        )
        return self.size

    def find(self, key: int) -> int:
        """Return the arc id for ``key``, or 0 if it is missing."""
        return self._slots.item(self._slot_of(key))

    def find_all(self, keys: np.ndarray) -> np.ndarray:
        """Return the arc id for each key; the vectorized version of ``find``."""
        slots = self._home(keys)
        arcs = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            arcs[pending] = found = self._slots.take(slots, mode="wrap")
            is_collision = (found != 0) & (self._keys[found] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision] + 1
        return arcs

    def _slot_of(self, key: int) -> int:
        slot = self._home(key)
        while (arc := self._slots.item(slot)) and self._keys.item(arc) != key:
            slot = (slot + 1) % len(self._slots)
        return slot

    def _home(self, keys: np.ndarray | int) -> np.ndarray | int:
        return (keys * 0x9E3779B1 & 0xFFFFFFFF) * len(self._slots) >> 32


class MergeTransducer:
    """Finite-state transducer that reads bytes left to right and emits the same token ids as BPE merging.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when
    re-encoded in isolation. This defines a nondeterministic transducer that guesses token boundaries. It is
    determinized here: each state is the set of active parse hypotheses, and each arc emits their common token
    prefix. Output therefore lags input by a few tokens, regardless of input length.

    The full transducer would be huge, so arcs are built lazily and cached. Once the cache reaches ``max_arcs``,
    it is cleared and rebuilt on demand, which bounds memory without affecting results.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for every single byte."
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._whole_pieces = pa.array(ranks.keys(), pa.binary())
        self._whole_ids = pa.array(zip(ranks.values()), _TOKEN_IDS_TYPE)
        self._forget()

    def __reduce__(self) -> tuple:
        return MergeTransducer, (self._ranks, self._max_arcs)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each text piece. A piece found in the vocabulary maps directly to that token."""
        dict_array = pieces.dictionary_encode()
        lengths = pc.binary_length(dict_array.dictionary).to_numpy()
        order = np.argsort(-lengths)
        n_long = np.count_nonzero(lengths > _SHORT_PIECE)
        sorted_pieces = dict_array.dictionary.take(order)
        encoded = [
            pa.array(
                map(self._run, sorted_pieces[:n_long].to_pylist()), _TOKEN_IDS_TYPE
            )
        ]
        encoded += [
            self._run_abreast(sorted_pieces[i : i + _ABREAST])
            for i in range(n_long, len(order), _ABREAST)
        ]
        vocab_indices = (
            pc.index_in(dict_array.dictionary, self._whole_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.where(
            vocab_indices < 0, np.argsort(order), len(order) + vocab_indices
        )
        return pa.concat_arrays([*encoded, self._whole_ids]).take(
            positions[dict_array.indices]
        )

    def _run(self, piece: bytes) -> np.ndarray:
        state, ids = 0, array("I")
        for symbol in chain(piece, [_END_OF_INPUT]):
            if self._arcs.size >= self._max_arcs:
                state = self._forget(keep=state)
            arc = self._arcs.find(key := state << 9 | symbol) or self._build_arc(key)
            state = self._arcs.targets.item(arc)
            ends = self._arcs.output_ends
            ids += self._arcs.output[ends.item(arc - 1) : ends.item(arc)]
        return np.asarray(ids)

    def _run_abreast(self, sorted_pieces: pa.Array) -> pa.ListArray:
        # The pieces must be sorted by descending length.
        if self._arcs.size >= self._max_arcs:
            self._forget()
        data, offsets = get_bytes_and_offsets(sorted_pieces)
        symbols = np.insert(data.astype(np.int64), offsets[1:], _END_OF_INPUT)
        offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)
        states = np.zeros(len(sorted_pieces), np.int64)
        arc_path = np.empty_like(symbols)
        for step in range(lengths[0]):
            positions = offsets[: np.count_nonzero(lengths > step)] + step
            arcs = self._arcs.find_all(
                keys := states[: len(positions)] << 9 | symbols[positions]
            )
            if not arcs.all():
                missing_keys, inverse = np.unique(keys[arcs == 0], return_inverse=True)
                arcs[arcs == 0] = np.array(
                    [self._build_arc(key) for key in missing_keys.tolist()]
                )[inverse]
            arc_path[positions], states = arcs, self._arcs.targets[arcs].astype(
                np.int64
            )
        starts = self._arcs.output_ends[arc_path - 1]
        counts = self._arcs.output_ends[arc_path] - starts
        ids = np.asarray(self._arcs.output)[concat_ranges(starts, counts)]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts))[offsets], ids)

    def _build_arc(self, key: int) -> int:
        state, symbol = divmod(key, 1 << 9)
        hypotheses = marshal.loads(self._readings[state])
        if symbol == _END_OF_INPUT:
            # A state's last hypothesis is the one with no partial token.
            return self._arcs.add(key, 0, hypotheses[-1][0])
        extended = [(tokens, prefix + bytes([symbol])) for tokens, prefix in hypotheses]
        candidates = (
            (*tokens, self._ranks[prefix])
            for tokens, prefix in extended
            if prefix in self._ranks
        )
        complete_parse = next(
            tokens for tokens in candidates if self._stay_apart(tokens[-2:])
        )
        active = [
            hypothesis for hypothesis in extended if hypothesis[1] in self._beginnings
        ] + [(complete_parse, b"")]
        n_common = len(complete_parse)
        while any(
            tokens[:n_common] != complete_parse[:n_common] for tokens, _ in active
        ):
            n_common -= 1
        target = self._state_of(
            tuple((tokens[n_common:], prefix) for tokens, prefix in active)
        )
        return self._arcs.add(key, target, complete_parse[:n_common])

    def _state_of(self, hypotheses: tuple[ParseHypothesis, ...]) -> int:
        # Serialized states use far less memory. Marshal version 2 produces identical bytes for equal values.
        serialized = marshal.dumps(hypotheses, 2)
        state = self._states.setdefault(serialized, len(self._readings))
        if state == len(self._readings):
            self._readings.append(serialized)
        return state

    def _forget(self, keep: int = 0) -> int:
        """Clear the cache except for the start state and state ``keep``, and return the new id of ``keep``."""
        hypotheses = marshal.loads(self._readings[keep]) if keep else _START_STATE
        self._arcs, self._readings, self._states = (
            _ArcTable(self._max_arcs + _ABREAST * (_SHORT_PIECE + 1)),
            [],
            {},
        )
        self._state_of(_START_STATE)
        return self._state_of(hypotheses)

    def _stay_apart(self, ids: tuple[int, ...]) -> bool:
        """Return whether BPE merging, lowest rank first, reproduces these one or two tokens from their bytes."""
        tokens = [self._tokens[token_id] for token_id in ids]
        if len(tokens) == 2 and b"".join(tokens) in self._ranks:
            return False
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while True:
            pair_ranks = map(self._ranks.get, map(bytes.__add__, parts, parts[1:]))
            if not (
                merges := [
                    (rank, i) for i, rank in enumerate(pair_ranks) if rank is not None
                ]
            ):
                return parts == tokens
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles tokens ending in the middle of a character.

    Buffers up to three bytes of an incomplete character. Invalid bytes decode to replacement characters.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode ``data`` and return the complete characters, buffering any incomplete trailing one."""
        data = self._unfinished + data
        n_buffered = n_missing = 0
        # Any non-continuation byte resets the decoder, so the last three bytes determine its state.
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                n_buffered = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and n_missing > 1:
                n_buffered = n_buffered + 1
                n_missing = n_missing - 1
            else:
                n_buffered = n_missing = 0
        self._unfinished = data[len(data) - n_buffered :]
        return data[: len(data) - n_buffered].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning a replacement character if the input ended mid-character."""
        buffered, self._unfinished = self._unfinished, b""
        return buffered.decode(errors="replace")
