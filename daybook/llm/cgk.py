"""CGK random-walk embedding of edit distance into Hamming distance, combined with bit-sampling LSH.

The embedding is from Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and Computing
Edit Distance in the Low Distance Regime" (2016). A walk emits the current symbol, then advances or stays
based on a random bit that depends on the step and the symbol. Two walks misaligned by an edit drift until
they resynchronise on the same symbol, after which their outputs match. Symbols here are encoded words.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from daybook.llm.arrays import hash_combine

TABLES_PER_WALK = 8
SAMPLES_PER_TABLE = 3
CALIBRATION_TRIALS = 400


@dataclass(frozen=True)
class CgkEmbeddings:
    """Independent embeddings for fixed-length sequences. `coins` holds random multipliers, indexed by
    (step, walk). `samples` holds the steps that each hash table reads, indexed by (sample, table, walk).
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def drawn(cls, length: int, num_walks: int, rng: np.random.Generator) -> Self:
        num_steps = 2 * length
        samples = rng.integers(
            num_steps, size=(SAMPLES_PER_TABLE, TABLES_PER_WALK, num_walks)
        )
        return cls(_random_symbols(rng, num_steps, num_walks) | np.uint64(1), samples)

    @classmethod
    def reaching(cls, target_recall: float, length: int, num_edits: int) -> Self:
        """Build embeddings with enough walks to reach `target_recall` on trials with `num_edits` random edits."""
        rng = np.random.default_rng(length)
        originals = _random_symbols(rng, CALIBRATION_TRIALS, length)
        edited = _apply_random_edits(originals, num_edits, rng)
        num_walks = 1
        while True:
            embeddings = cls.drawn(length, num_walks, rng)
            if (embeddings.keys(originals) == embeddings.keys(edited)).any(
                axis=1
            ).mean() >= target_recall:
                return embeddings
            num_walks *= 2

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the emitted symbols, indexed by (sequence, step, walk) and zero-padded past the end of the input."""
        num_sequences, length = sequences.shape
        num_steps, num_walks = self.coins.shape
        padded = np.pad(sequences, ((0, 0), (0, num_steps - length))).ravel()
        positions = np.repeat(
            np.arange(num_sequences)[:, None] * num_steps, num_walks, axis=1
        )
        embedded = np.empty((num_sequences, num_steps, num_walks), np.uint64)
        for step, multipliers in enumerate(self.coins):
            embedded[:, step] = symbols = padded[positions]
            positions += (symbols * multipliers).view(np.int64) < 0
        return embedded

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return each sequence's LSH bucket key for every hash table, salted with the table index."""
        embedded = self.embed(sequences)
        walk_ids = np.arange(self.coins.shape[1])
        buckets = hash_combine(
            *(embedded[:, steps, walk_ids] for steps in self.samples)
        ).reshape(len(sequences), -1)
        return hash_combine(buckets, np.arange(buckets.shape[1]))


def find_best_match(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the substring of `text` that best matches `pattern`."""
    # Each cell packs its cost and start offset into one integer, so taking the minimum also propagates the start.
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for symbol in pattern:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:], row[:-1] + edit_cost * (text != symbol), out=next_row[1:]
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end


def _random_symbols(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64)


def _apply_random_edits(
    sequences: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, truncating or padding to the original length."""
    num_sequences, length = sequences.shape
    indices = np.arange(length)
    for _ in range(num_edits):
        pos = rng.integers(length, size=(num_sequences, 1))
        shift = rng.integers(-1, 2, size=(num_sequences, 1))
        sources = np.where(
            (indices == pos) & (shift <= 0),
            length,
            np.where(indices >= pos, indices + shift, indices),
        )
        sequences = np.take_along_axis(
            np.hstack([sequences, _random_symbols(rng, num_sequences, 1)]),
            sources,
            axis=1,
        )
    return sequences
