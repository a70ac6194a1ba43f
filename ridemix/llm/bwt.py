"""Column-wise Burrows-Wheeler transform (BWT) construction for a collection of strings.

Implements the Bauer-Cox-Rosone algorithm and its longest common prefix (LCP) extension (Cox et al.,
2016), which needs no suffix comparisons. Each round reads the partial BWT from a file, inserts one
suffix per string at the position given by the last-to-first (LF) mapping, and writes the next file.
Strings are left-aligned, so shorter strings become active in later rounds.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from ridemix.llm.tasks import lengths_to_offsets

END_MARKER = -1


class BWTResult(NamedTuple):
    """BWT and LCP arrays in sorted suffix order. Empty suffixes come first, in input order.

    Attributes:
        symbols: The byte preceding each suffix, or :data:`END_MARKER` for a whole string.
        common: The LCP length in bytes of each suffix and its predecessor, capped at a limit.
    """

    symbols: np.ndarray
    common: np.ndarray

    def ranks(self, lengths: np.ndarray) -> np.ndarray:
        """Return the inverse suffix array: the suffix rank at each byte of the joined strings."""
        lf_mapping = np.empty(len(self.symbols), np.int64)
        lf_mapping[np.argsort(self.symbols, kind="stable")] = np.arange(
            len(self.symbols)
        )
        ends = lengths_to_offsets(lengths)[1:]
        ranks = np.empty(ends[-1], np.int64)
        positions = np.arange(len(lengths))
        for suffix_length in range(1, lengths[0] + 1):
            positions = lf_mapping[
                positions[: np.count_nonzero(lengths >= suffix_length)]
            ]
            ranks[ends[: len(positions)] - suffix_length] = positions
        return ranks


class RoundFiles:
    """Spills cells between rounds to a file that is written and read once, sequentially."""

    def __init__(self, files: FileSystem, folder: str) -> None:
        self._files = files
        self._path = f"{folder}/round-{uuid.uuid4().hex}"
        files.create_dir(folder)

    def write(self, cells: np.ndarray) -> None:
        """Write the cells of a completed round."""
        self._bytes, self._cell_type = cells.nbytes, cells.dtype
        with self._files.open_output_stream(self._path, compression=None) as stream:
            stream.write(cells.data)

    def take(self) -> np.ndarray:
        """Read the most recently written cells and delete the file."""
        with self._files.open_input_stream(self._path, compression=None) as stream:
            content = stream.read(self._bytes)
        self._files.delete_file(self._path)
        return np.frombuffer(content, self._cell_type)


class _OccurrenceIndex:
    """Tracks symbol positions as cells are inserted in each round.

    An occurrence is a packed integer with the symbol in the high bits and the 1-based position in
    the low bits, so sorting occurrences gives the LF mapping. Insertions preserve their relative
    order, so most stay in ``_settled`` with their old positions and each round sorts only the
    occurrences in ``_recent``.
    """

    def __init__(self, size: int) -> None:
        self._type, self._place_bits = (
            (np.uint32, 24) if size < 1 << 24 else (np.int64, 48)
        )
        self._nowhere = (1 << self._place_bits) - 1
        # Recent cell positions, and the number of settled cells before each recent and newest cell.
        self._recent = self._passed = self._newest_passed = np.empty(0, np.int64)
        self._settled = self._sorted(np.empty(0, np.uint8), self._recent)

    def insert(self, old_cells: np.ndarray, positions: np.ndarray) -> None:
        """Record the insertion of new cells, given their final positions in ascending order."""
        # Rebuild once repeatedly sorting the recent cells has cost about as much as a full sort.
        if len(self._recent) ** 2 > len(old_cells) * len(positions):
            all_positions = np.arange(1, len(old_cells), dtype=self._type)
            self._settled = self._sorted(old_cells[:-1].astype(np.uint8), all_positions)
            self._recent = self._passed = np.empty(0, np.int64)
        num_old_before = positions - np.arange(len(positions))
        self._newest_passed = num_old_before - self._recent.searchsorted(num_old_before)
        self._passed = _insert_values(
            self._passed, positions - self._newest_passed, self._newest_passed
        )
        self._recent = self._passed + np.arange(len(self._passed))

    def around(
        self, cells: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each newly inserted cell's rank and its symbol's previous and next positions.

        Falls back to the cell's own position if there is no previous or next occurrence.
        """
        recent = self._sorted(
            cells.take(self._recent).astype(np.uint8), self._recent + 1
        )
        symbols = cells.take(positions).astype(np.uint8)
        bases = symbols.astype(np.int64) << self._place_bits
        order = symbols.argsort(kind="stable")

        def count_up_to(
            occurrences: np.ndarray, max_positions: np.ndarray
        ) -> np.ndarray:
            # Search in ascending key order for better CPU cache locality.
            counts = np.empty_like(order)
            keys = (bases + max_positions).astype(self._type)
            counts[order] = occurrences.searchsorted(keys.take(order), side="right")
            return counts

        n_recent = count_up_to(recent, positions)
        n_settled = count_up_to(self._settled, self._newest_passed)
        prev_settled, next_settled = (
            self._settled.take(i) - bases for i in (n_settled - 1, n_settled)
        )
        prev_settled += self._passed.searchsorted(prev_settled)
        next_settled += self._passed.searchsorted(next_settled)
        prev_pos = np.maximum(prev_settled, recent.take(n_recent - 1) - bases)
        next_pos = np.minimum(next_settled, recent.take(n_recent + 1) - bases)
        return (
            n_recent + n_settled - 2,
            np.where(prev_pos > 0, prev_pos - 1, positions),
            np.where(next_pos < self._nowhere, next_pos - 1, positions),
        )

    def _sorted(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Pack and sort occurrences, adding a minimum and a maximum sentinel."""
        occurrences = np.empty(len(symbols) + 2, self._type)
        occurrences[0], occurrences[-1] = 0, 0xFF << self._place_bits | self._nowhere
        occurrences[1:-1] = symbols.astype(self._type) << self._place_bits
        occurrences[1:-1] |= positions.astype(self._type, copy=False)
        occurrences.sort()
        return occurrences


def build_bwt(strings: Sequence[bytes], max_lcp: int, store: RoundFiles) -> BWTResult:
    """Build the BWT and LCP arrays of one or more strings, which must be sorted longest first.

    Each suffix is packed into one *cell*, with its symbol in the low byte and its LCP in the higher
    bits. A zero sentinel cell at the end gives every suffix a successor.
    """
    lengths = np.array(list(map(len, strings)))
    text = np.frombuffer(b"".join([*strings, b"\0"]), np.uint8)
    starts = lengths_to_offsets(lengths)
    occurrences = _OccurrenceIndex(len(text) + len(strings))
    store.write(np.zeros(1, np.min_scalar_type(max_lcp << 8)))
    # Ascending positions of the longest suffixes so far, and the strings they belong to.
    positions = string_ids = np.empty(0, np.int64)
    for column in range(lengths[0], -1, -1):
        old_cells = store.take()
        num_active = np.count_nonzero(lengths >= column)
        new_ids = np.arange(len(string_ids), num_active)
        ranks, prev_lcp, next_lcp = _extend_suffixes(
            old_cells, positions, occurrences, max_lcp
        )
        targets = ranks + num_active
        target_order = np.argsort(old_cells[positions].astype(np.uint8), kind="stable")
        positions = np.concatenate([new_ids, targets[target_order]])
        string_ids = np.concatenate([new_ids, string_ids[target_order]])

        occurrences.insert(old_cells, positions)
        cells = _insert_values(
            old_cells, positions, text[starts[string_ids] + column - 1]
        )
        for indices, lcp in ((targets + 1, next_lcp), (targets, prev_lcp)):
            cells[indices] = lcp << 8 | cells[indices] & 0xFF
        store.write(cells)
    cells = store.take()[:-1]
    symbols = (cells & 0xFF).astype(np.int16)
    symbols[positions] = END_MARKER
    return BWTResult(symbols, cells >> 8)


def _insert_values(
    existing: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Insert ``values`` at the given output positions, preserving the order of existing values."""
    is_existing = np.ones(len(existing) + len(positions), bool)
    is_existing[positions] = False
    merged = np.empty(len(is_existing), existing.dtype)
    merged[is_existing] = existing
    merged[positions] = values
    return merged


def _extend_suffixes(
    cells: np.ndarray,
    positions: np.ndarray,
    occurrences: _OccurrenceIndex,
    max_lcp: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes at ``positions`` by their preceding symbols.

    Returns their ranks among the non-empty suffixes and their LCPs with both new neighbours. Each
    neighbour comes from the nearest occurrence of the same symbol, and its LCP is one more than the
    minimum LCP over the range to that occurrence.
    """
    ranks, prev_pos, next_pos = occurrences.around(cells, positions)
    # Reverse the order so that ``reduceat`` skips the gaps between consecutive suffixes' ranges.
    bounds = (
        np.column_stack([prev_pos[::-1], positions[::-1], next_pos[::-1]]).ravel() + 1
    )
    min_lcp = np.minimum.reduceat(cells, bounds) >> 8
    lcp = np.minimum(min_lcp + 1, max_lcp).reshape(-1, 3)[::-1]
    return ranks, lcp[:, 0] * (prev_pos < positions), lcp[:, 1] * (positions < next_pos)
