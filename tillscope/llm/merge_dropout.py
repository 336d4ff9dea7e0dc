"""Byte-pair encoding (BPE) merges with seeded dropout for a batch of texts.

Each run of characters has a priority queue of adjacent pairs that form a piece, ordered by highest score and then
leftmost position. Each popped candidate is either merged or permanently skipped, based on a hash of the document key,
position and piece. See Provilkov et al., "BPE-Dropout: Simple and Effective Subword Regularization" (2020).
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillscope.llm.batches import splitmix64

NO_PIECE = 0

# Length buckets for vectorized merging; longer runs are merged one at a time.
_WIDTHS = (2, 3, 4, 6, 8, 10, 12, 16, 24, 64)
_POSITION_BITS = 6
_NO_MERGE_RANK = 2**24


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from a pair of adjacent pieces to the merged piece and its rank.

    ``pairs`` also includes character pairs that do not form a piece but are adjacent within one, mapped to
    ``NO_PIECE``. A merge can therefore never span a character pair that is missing from the table. The last element
    of ``merged`` is the sentinel for missing pairs.
    """

    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int], scores: np.ndarray) -> "MergeTable":
        """Build the merge table from the ``vocab`` of normal pieces and the ``scores`` of all pieces."""
        vocab_size, merges = len(scores), {}
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[split - 1] in vocab and piece[split] in vocab:
                    merges.setdefault(
                        vocab[piece[split - 1]] * vocab_size + vocab[piece[split]],
                        NO_PIECE,
                    )
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]] * vocab_size + vocab[piece[split:]]] = (
                        piece_id
                    )
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        ranks[NO_PIECE] = _NO_MERGE_RANK
        return cls(
            pd.Index(list(merges), np.int64),
            np.array([*merges.values(), NO_PIECE]),
            ranks,
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair in ``pairs``, or -1 if it is missing."""
        return self.pairs.get_indexer(left * len(self.ranks) + right)


def merge_symbols(
    table: MergeTable, symbols: np.ndarray, salts: np.ndarray, dropout: float
) -> np.ndarray:
    """Merge the single-character pieces in ``symbols`` in place, and return a mask of the positions that start a piece.

    ``NO_PIECE`` never merges, so it can be used as a document separator. ``salts`` holds the hash key of each position.
    """
    pair_idx = table.find(symbols[:-1], symbols[1:])
    starts = np.flatnonzero(np.append(True, pair_idx < 0))
    lengths = np.diff(starts, append=len(symbols))
    state = _MergeState(
        table, symbols, np.append(table.merged[pair_idx], NO_PIECE), salts, dropout
    )
    for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
        bucket_runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        state.work_off_together(starts[bucket_runs], lengths[bucket_runs], width)
    for run in np.flatnonzero(lengths > _WIDTHS[-1]):
        state.work_off_alone(int(starts[run]), int(lengths[run]))
    return state.standing


class _MergeState:
    """Mutable merge state. A piece is stored at its first character's position, and a candidate at its left piece's."""

    def __init__(
        self,
        table: MergeTable,
        symbols: np.ndarray,
        candidates: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self.table = table
        self.symbols = symbols
        self.candidates = candidates
        self.salts = salts
        self.piece_salts = splitmix64(np.arange(len(table.ranks)))
        self.skip_below = round(dropout * 2**53)
        self.standing = np.ones(len(symbols), bool)

    def accepted(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            splitmix64(self.salts[positions] + self.piece_salts[pieces]) >> 11
            >= self.skip_below
        )

    def work_off_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge runs in vectorized steps, popping each run's top candidate. ``queues`` has one column per run."""
        n_runs = len(starts)
        sentinel = _NO_MERGE_RANK << _POSITION_BITS
        offsets = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            self.table.ranks[self.candidates.take(starts + offsets, mode="clip")]
            << _POSITION_BITS
            | offsets
        )
        queues[offsets >= lengths] = sentinel
        flat_queues = queues.reshape(-1)
        next_offsets = np.repeat(np.arange(1, width + 1, dtype=np.int8), n_runs)
        prev_offsets = next_offsets - 2

        def enqueue_candidates(
            run: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            start = starts[run]
            pieces = self.table.merged[
                self.table.find(self.symbols[start + left], self.symbols[start + right])
            ]
            self.candidates[start + left] = pieces
            flat_queues[left * n_runs + run] = (
                self.table.ranks[pieces] << _POSITION_BITS | left
            )

        while len(run := np.flatnonzero((heads := queues.min(axis=0)) < sentinel)):
            offset = heads[run].astype(np.intp) & 2**_POSITION_BITS - 1
            flat_queues[offset * n_runs + run] = sentinel
            positions = starts[run] + offset
            accepted_idx = np.flatnonzero(
                self.accepted(positions, self.candidates[positions])
            )
            run, offset, positions = (
                run[accepted_idx],
                offset[accepted_idx],
                positions[accepted_idx],
            )

            flat_idx = offset * n_runs + run
            left_length = next_offsets[flat_idx] - offset
            self.symbols[positions] = self.candidates[positions]
            self.standing[positions + left_length] = False
            flat_queues[flat_idx + left_length * n_runs] = sentinel
            next_offsets[flat_idx] = successors = next_offsets[
                flat_idx + left_length * n_runs
            ].astype(np.intp)
            predecessors = prev_offsets[flat_idx].astype(np.intp)

            in_bounds = np.flatnonzero(successors < lengths[run])
            prev_offsets[successors[in_bounds] * n_runs + run[in_bounds]] = offset[
                in_bounds
            ]
            enqueue_candidates(run[in_bounds], offset[in_bounds], successors[in_bounds])
            in_bounds = np.flatnonzero(predecessors >= 0)
            enqueue_candidates(
                run[in_bounds], predecessors[in_bounds], offset[in_bounds]
            )

    def work_off_alone(self, start: int, length: int) -> None:
        """Merge a single long run with the same algorithm, using a heap as the priority queue."""
        symbols, candidates, is_piece_start = (
            array[start : start + length]
            for array in (self.symbols, self.candidates, self.standing)
        )
        next_offsets = list(range(1, length + 1))
        prev_offsets = list(range(-1, length))
        ranks = self.table.ranks
        heap = sorted(
            (int(ranks[piece]), offset, piece)
            for offset, piece in enumerate(candidates.tolist())
            if piece
        )
        while heap:
            _, offset, piece = heapq.heappop(heap)
            if (
                not is_piece_start[offset]
                or candidates[offset] != piece
                or not self.accepted([start + offset], [piece])[0]
            ):
                continue
            symbols[offset], is_piece_start[next_offsets[offset]] = piece, False
            next_offsets[offset] = next_offsets[next_offsets[offset]]
            prev_offsets[next_offsets[offset]] = offset
            for left, right in (
                (prev_offsets[offset], offset),
                (offset, next_offsets[offset]),
            ):
                if left >= 0 and right < length:
                    pair = int(symbols[left]) * len(ranks) + int(symbols[right])
                    pair_idx = (
                        self.table.pairs.get_loc(pair)
                        if pair in self.table.pairs
                        else -1
                    )
                    candidates[left] = piece = int(self.table.merged[pair_idx])
                    if piece != NO_PIECE:
                        heapq.heappush(heap, (int(ranks[piece]), left, piece))
