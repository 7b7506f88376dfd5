"""NumPy helpers for the work inside a task."""

import numpy as np

# Odd multipliers: the golden-ratio constant and the two of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
FINALISER_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all values of the half-open ranges, in order: the number of its range, and the value."""
    lengths = ends - starts
    owners = np.repeat(np.arange(len(starts)), lengths)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(lengths))[owners]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def matches(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places in `probes` and in `sorted_keys` of all equal pairs."""
    return ranges(
        np.searchsorted(sorted_keys, probes),
        np.searchsorted(sorted_keys, probes, side="right"),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over all bits, one to one."""
    for multiplier in FINALISER_MULTIPLIERS:
        values = (values ^ (values >> 30)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """One 64-bit key for each tuple of integers."""
    key = first.astype(np.uint64, copy=False)
    for other in others:
        key = key * np.uint64(GOLDEN_RATIO_64) + other.astype(np.uint64, copy=False)
    return key


def hash_slices(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit hash of each `symbols[start:end]` that does not depend on where the slice lies."""
    powers = np.cumprod(np.full(len(symbols), GOLDEN_RATIO_64, np.uint64))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers, out=sums[1:])
    at_full_power = (sums[ends] - sums[starts]) * powers[::-1][starts]
    return mix64(at_full_power * np.uint64(pow(GOLDEN_RATIO_64, -len(symbols), 2**64)))
