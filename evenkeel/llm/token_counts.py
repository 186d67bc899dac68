"""Count SentencePiece BPE tokens with a finite-state transducer, without producing the tokens.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair stays
separate when encoded on its own (Berglund and van der Merwe, 2023). A scanner therefore only needs
to track the partially matched pieces and the piece preceding each. These combinations are finite
and form the states. Each transition emits the number of tokens that it finalizes.

Texts are split into chunks, which are processed in parallel. Each chunk maps entry states to exit
states and counts, and a parallel prefix scan composes the maps, so one long text is as fast as many
short ones.
"""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from evenkeel.llm import corpus
from evenkeel.llm.batches import (
    WorkerLocal,
    counts_to_offsets,
    map_slices,
    sanitize_utf8,
)
from evenkeel.settings import MIB

_CHUNK_CHARS = 128
_LOOKBACK_CHARS = 16

# Pads a text to whole chunks and resets to the start state. No text contains a lone surrogate.
_END_SENTINEL = "\ud800"
_CHAR_BITS, _COUNT_BITS, _TABLE_BITS = 21, 16, 21

# Per-worker cache limit for compiled transitions, at about 250 bytes each including their states.
_MAX_TRANSITIONS = 1_000_000

# A partial match: (prefix matched so far, previous piece, number of tokens not yet emitted).
_Thread = tuple[str, str, int]
_START_STATE: tuple[_Thread, ...] = (("", "", 0),)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    Null and empty texts have zero bytes and tokens. Duplicate rows are counted separately, and
    other columns are dropped. Models other than BPE with byte fallback are rejected.
    """
    model = Path(model_path).read_bytes()
    Transducer(model).verify()
    transducer = WorkerLocal(docs.sparkSession, lambda: Transducer(model))

    def count_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": transducer.get().count(
                sanitize_utf8(batch["text"]).to_pylist()
            ),
        }

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_slices(corpus.texts(docs), count_batch, schema, slice_bytes=2 * MIB)


class Transducer:
    """A deterministic transducer for a vocabulary. Transitions are compiled lazily on first use."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        self._scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(processor.vocab_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        splits = [
            (piece, pos) for piece in self._scores for pos in range(1, len(piece))
        ]
        self._beginnings = {piece[:pos] for piece, pos in splits}
        self._joints = {piece[pos - 1 : pos + 1] for piece, pos in splits}
        self._forget()

    def verify(self) -> None:
        """Raise ``ValueError`` if the model's token counts differ from BPE with byte fallback."""
        pieces = list(self._scores)
        probes = ["\U0010fffd", *("".join(pieces[start::97]) for start in range(8))]
        if self.count(probes).tolist() != [
            len(self._library.encode(text)) for text in probes
        ]:
            raise ValueError(
                "only SentencePiece BPE models with byte fallback can be compiled"
            )

    def count(self, texts: list[str]) -> np.ndarray:
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()
        normalised = map(self._library.normalize, texts)
        padded = [
            text + _END_SENTINEL * (_CHUNK_CHARS - len(text) % _CHUNK_CHARS)
            for text in normalised
        ]
        chars = np.frombuffer(
            "".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32
        )
        chunks = chars.reshape(-1, _CHUNK_CHARS)
        offsets = counts_to_offsets([len(text) // _CHUNK_CHARS for text in padded])
        is_last = np.zeros(len(chunks), bool)
        is_last[offsets[1:] - 1] = True
        return _compose_transitions(*self._state_maps(chunks, is_last))[offsets[:-1]]

    def _state_maps(
        self, chunks: np.ndarray, is_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build each chunk's state map for every possible exit state of the previous chunk.

        Returns each map entry's token count and the index of its successor in the next map, or -1.
        Entry ``n`` belongs to chunk ``n`` and the entry state predicted from the preceding
        characters. Extra entries are rare, because the state depends mostly on recent characters.
        """
        predicted_states, _ = self._run(
            np.zeros(len(chunks), np.int64), chunks[:, -_LOOKBACK_CHARS:]
        )
        predicted_states = np.roll(predicted_states, 1)
        chunk_ids = np.arange(len(chunks))
        states = predicted_states
        extra_entries: dict[tuple[int, int], int] = {}
        all_counts, all_successors = [], []
        while len(chunk_ids):
            exit_states, counts = self._run(states, chunks[chunk_ids])
            successors = np.where(is_last[chunk_ids], -1, chunk_ids + 1)
            pending = []
            for i in np.flatnonzero(
                (successors >= 0) & (exit_states != predicted_states[successors])
            ):
                entry = (successors[i], exit_states[i])
                if entry not in extra_entries:
                    extra_entries[entry] = len(chunks) + len(extra_entries)
                    pending.append(entry)
                successors[i] = extra_entries[entry]
            all_counts.append(counts)
            all_successors.append(successors)
            chunk_ids, states = np.array(pending, np.int64).reshape(-1, 2).T
        return np.concatenate(all_counts), np.concatenate(all_successors)

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks from their entry states in lockstep, one character per step."""
        counts = np.zeros(len(states), np.int64)
        for chars in np.ascontiguousarray(chunks.T):
            keys = states << _CHAR_BITS | chars
            slots = keys * 0x2545F4914F6CDD1D >> 64 - _TABLE_BITS
            cached_keys, transitions = self._table.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            transitions[misses] = [
                self._transition(key) for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = np.stack(
                [keys[misses], transitions[misses]], axis=1
            )
            states = transitions >> _COUNT_BITS
            counts += transitions & 2**_COUNT_BITS - 1
        return states, counts

    def _transition(self, key: int) -> int:
        """Return the next state and the emitted token count, packed into one integer."""
        if key not in self._transitions:
            state, char = divmod(key, 2**_CHAR_BITS)
            threads, emitted = self._compile(self._states[state], chr(char))
            next_state = self._numbers.setdefault(threads, len(self._states))
            if next_state == len(self._states):
                self._states.append(threads)
            self._transitions[key] = next_state << _COUNT_BITS | emitted
        return self._transitions[key]

    def _compile(
        self, threads: tuple[_Thread, ...], char: str
    ) -> tuple[tuple[_Thread, ...], int]:
        """Advance all threads by ``char``. The one that completes a valid piece starts a new one."""
        if char == _END_SENTINEL:
            return _START_STATE, threads[-1][2]
        last_piece = char
        total = threads[-1][2] + (1 if char in self._scores else len(char.encode()))
        advanced = []
        for prefix, prev_piece, count in threads:
            piece = prefix + char
            if not prefix and prev_piece[-1:] + char not in self._joints:
                prev_piece = ""
            if prefix and piece in self._scores and self._stay_apart(prev_piece, piece):
                last_piece, total = piece, count + 1
            if piece in self._beginnings:
                advanced.append((piece, prev_piece, count))
        advanced.append(("", last_piece, total))
        emitted = min(count for _, _, count in advanced)
        next_threads = [
            (prefix, prev_piece, count - emitted)
            for prefix, prev_piece, count in advanced
        ]
        return tuple(map(self._threads.setdefault, next_threads, next_threads)), emitted

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        joined = prev_piece + piece
        if joined not in self._last_lengths:
            self._last_lengths[joined] = len(self._merge(joined)[-1])
        return self._last_lengths[joined] == len(piece)

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the top-scoring adjacent pair, leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -math.inf:
                break
            parts[best_index] += parts.pop(best_index + 1)
        return parts

    def _forget(self) -> None:
        self._states, self._numbers = [_START_STATE], {_START_STATE: 0}
        self._threads: dict[_Thread, _Thread] = {}
        self._last_lengths: dict[str, int] = {}
        self._transitions: dict[int, int] = {}
        # Direct-mapped cache of recent transitions, indexed by key hash for vectorized lookups.
        self._table = np.full((2**_TABLE_BITS, 2), -1, np.int64)


def _compose_transitions(counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Sum counts by pointer jumping: after n steps, each entry covers 2**n chunks of its text."""
    while (active := np.flatnonzero(successors >= 0)).size:
        next_entries = successors[active]
        counts[active] += counts[next_entries]
        successors[active] = successors[next_entries]
    return counts
