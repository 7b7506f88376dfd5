"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets" (2012). The strings are right-aligned and processed column by column. Each round reads one more
symbol per string and inserts the suffix starting there at the position given by the last-to-first (LF)
mapping. Suffixes are never compared, and the only state between rounds is a few serialisable flat arrays.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

END = 0


@dataclass
class CollectionBwt:
    """BWT and LCP state for the sorted suffixes inserted so far.

    `before[i]` is the symbol preceding suffix i (the BWT), and `common[i]` is the length of its LCP with
    suffix i - 1. `newest` holds the position of each string's longest suffix, or -1 once the string is fully
    inserted, and `columns` holds the remaining symbols. Symbols are encoded as byte + 1, so strings must not
    contain 0xFF, which never occurs in UTF-8.
    """

    before: np.ndarray
    common: np.ndarray
    newest: np.ndarray
    columns: np.ndarray
    lengths: np.ndarray

    @classmethod
    def begin(cls, strings: Sequence[bytes]) -> Self:
        """Initialise the transform with only the empty suffixes. Strings must be shorter than 64 KiB."""
        lengths = np.array([len(string) for string in strings], np.uint16)
        padded = b"".join(
            string.rjust(int(lengths.max()) + 1, b"\xff") for string in strings
        )
        columns = (
            (np.frombuffer(padded, np.uint8).reshape(len(strings), -1) + np.uint8(1))
            .T[::-1]
            .copy()
        )
        positions = np.where(lengths > 0, np.arange(len(strings)), -1)
        return cls(
            columns[0],
            np.zeros(len(strings), np.uint16),
            positions,
            columns[1:],
            lengths,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(stream := io.BytesIO(), **vars(self))
        return stream.getvalue()

    def advance(self, rounds: int | None = None) -> Self:
        """Insert the next `rounds` columns, or all remaining columns by default."""
        for column in self.columns[:rounds]:
            self._insert(column)
            self.columns = self.columns[1:]
        return self

    def repeated(self, length: int) -> np.ndarray:
        """Return a (string, offset) mask of the `length`-byte substrings that also occur elsewhere in the collection."""
        shares_prefix = self.common >= length
        shares_prefix[:-1] |= shares_prefix[1:]
        # Once all strings are fully inserted, a stable sort by symbol gives exactly the LF mapping.
        _, lf_mapping = self._by_symbol()
        is_repeated = np.zeros((len(self.lengths), int(self.lengths.max()) + 1), bool)
        string_ids = positions = np.arange(len(self.lengths))
        for suffix_length in range(1, is_repeated.shape[1]):
            is_active = self.lengths[string_ids] >= suffix_length
            string_ids = string_ids[is_active]
            positions = lf_mapping[positions[is_active]]
            is_repeated[string_ids, self.lengths[string_ids] - suffix_length] = (
                shares_prefix[positions]
            )
        return is_repeated

    def _by_symbol(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions stably sorted by BWT symbol, and each position's rank in that order."""
        order = np.argsort(self.before, kind="stable")
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order), dtype=np.int32)
        return order, ranks

    def _insert(self, column: np.ndarray) -> None:
        active_ids = np.flatnonzero(self.newest >= 0)
        active_ids = active_ids[np.argsort(self.newest[active_ids])]
        positions = self.newest[active_ids]
        order, ranks = self._by_symbol()
        ranks = ranks[positions]

        # A new suffix's neighbours are extensions of the nearest suffixes preceded by the same symbol.
        prev_positions = order.take(ranks - 1, mode="clip")
        next_positions = order.take(ranks + 1, mode="clip")
        prev_lcp = self._extended(prev_positions, positions)
        next_lcp = self._extended(positions, next_positions)

        # Empty suffixes sort first, but the ranks count only those of finished strings, so add the active ones.
        new_positions = ranks + len(active_ids)
        is_existing = np.ones(len(order) + len(active_ids), bool)
        is_existing[new_positions] = False
        bwt = np.empty(len(is_existing), np.uint8)
        lcp = np.empty(len(is_existing) + 1, np.uint16)
        bwt[is_existing], lcp[:-1][is_existing] = self.before, self.common
        bwt[new_positions], lcp[new_positions + 1], lcp[new_positions] = (
            column[active_ids],
            next_lcp,
            prev_lcp,
        )
        self.before, self.common = bwt, lcp[:-1]
        self.newest[active_ids] = np.where(column[active_ids] == END, -1, new_positions)

    def _extended(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair after prepending each suffix's BWT symbol."""
        same_symbol = (left < right) & (self.before[left] == self.before[right])
        boundaries = (
            np.column_stack([left[same_symbol], right[same_symbol]]).ravel() + 1
        )
        lengths = np.zeros(len(left), np.uint16)
        lengths[same_symbol] = (
            np.minimum.reduceat(np.append(self.common, np.uint16(0)), boundaries)[::2]
            + 1
        )
        return lengths
