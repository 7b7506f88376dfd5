"""Toxicity scoring by compression distance.

Two zstandard dictionaries are trained, one on toxic text and one on non-toxic text. Every window of a document
is compressed with both, and is flagged as toxic if the toxic dictionary saves at least a calibrated number of
bytes. Logistic regression converts the counts of flagged windows into a probability.

Abuse is usually only a word or two in an otherwise normal window, so two measures reduce noise. First, each
word is encoded as a fixed-width code before compression, which prevents partial-word matches. Second, the
dictionaries are trained contrastively: they store the common words at the same offsets, and differ only in
the words that are significantly more frequent in their own class.
"""

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, length, xxhash64

from daybook.llm.arrays import hash_combine, ranges, mix64
from daybook.llm.frames import bounded_sample, map_text_chunks
from daybook.llm.words import split_words
from daybook.operators.columns import union_by_name

WINDOW_WORDS = 16
COMMON_WORDS = 512
FOLDS = 5
# Candidate thresholds, in bytes saved, for flagging a window as toxic. Calibration selects among them.
THRESHOLDS = range(1, 9)
# A word is class-specific if it is at least this many times as frequent in that class, given enough evidence.
MIN_RATE_RATIO = 12.0
# Log-likelihood ratio cutoffs, in nats, for a strict and a lenient dictionary pair.
# The lenient pair also includes words supported by only a few labelled examples.
EVIDENCE_LEVELS = (10.0, 4.0)
# Cap each word's count per document, because word occurrences are bursty.
MAX_TERM_FREQUENCY = 3
# zstandard stores a block uncompressed if the gain is small, which would hide small savings without this padding.
COMPRESSIBLE_TAIL = bytes(32)


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    def savings(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and the bytes saved by the toxic dictionary over the non-toxic one."""
        window_counts = -(-np.diff(bounds) // WINDOW_WORDS)
        text_indices, window_indices = ranges(
            np.zeros_like(window_counts), window_counts
        )
        starts = bounds[text_indices] + window_indices * WINDOW_WORDS
        ends = np.minimum(starts + WINDOW_WORDS, bounds[text_indices + 1])
        encoded = codes.tobytes()
        byte_ranges = zip(
            (starts * codes.itemsize).tolist(), (ends * codes.itemsize).tolist()
        )
        windows = [encoded[start:end] + COMPRESSIBLE_TAIL for start, end in byte_ranges]
        return text_indices, _compressed_lengths(
            windows, self.ordinary
        ) - _compressed_lengths(windows, self.toxic)


@dataclass(frozen=True)
class ToxicityModel:
    """A dictionary pair and threshold for each of the `EVIDENCE_LEVELS`, plus regression coefficients (`curve`)."""

    dictionaries: list[Dictionaries]
    thresholds: list[int]
    curve: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        words = split_words(texts)
        features = [
            _window_counts(
                *pair.savings(words.codes, words.bounds), threshold, len(texts)
            )
            for pair, threshold in zip(self.dictionaries, self.thresholds)
        ]
        return _sigmoid(np.column_stack([np.ones(len(texts)), *features]) @ self.curve)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    max_text_length: int = 20_000,
) -> ToxicityModel:
    """Train a model on the `docs` (doc_id, text) that have `labels` (doc_id, toxic).

    The training sample has at most `rows_per_class` documents per class, each at most `max_text_length`
    characters long. Labels other than 0 and 1 are ignored, and conflicting labels resolve to toxic. With only
    one class present, all texts get roughly the same score; with no examples, all texts score 0.5.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    class_sizes = valid_labels.agg(
        count_if(col("toxic") == 0), count_if(col("toxic") == 1)
    ).first()
    class_dfs = [valid_labels.filter(col("toxic") == label) for label in (0, 1)]
    sampled_labels = union_by_name(
        *(
            bounded_sample(df, "doc_id", size, rows_per_class)
            for df, size in zip(class_dfs, class_sizes)
        )
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = (
        labelled.filter(length("text") <= max_text_length)
        .select("text", "toxic")
        .distinct()
    )
    rows = sample.orderBy(xxhash64("text"), "toxic").take(2 * rows_per_class)
    return train(
        [row.text for row in rows],
        np.array([row.toxic for row in rows], bool),
        np.array(class_sizes),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a column with each document's toxicity probability, without a shuffle.

    A text with no words is scored as having no toxic windows. Identical texts get identical scores.
    """
    return docs.withColumn(
        output, map_text_chunks(model.scores, col(text_col), "double")
    )


def train(
    texts: list[str], labels: np.ndarray, class_sizes: np.ndarray
) -> ToxicityModel:
    """Fit a model on a sample, given the full corpus's non-toxic and toxic document counts in `class_sizes`.

    Calibration uses out-of-fold savings, so no document is scored by dictionaries trained on it.
    """
    encoded = [split_words([text]).codes for text in texts]
    unique_indices = _drop_near_duplicates(encoded)
    encoded, labels = [encoded[index] for index in unique_indices], labels[
        unique_indices
    ]
    if not encoded:
        return ToxicityModel([], [], np.zeros(1))

    folds = np.argsort(np.argsort(labels, kind="stable")) % FOLDS
    vocabulary, term_counts = _count_terms(encoded, folds, labels)
    weights = (class_sizes / np.maximum(np.bincount(labels, minlength=2), 1))[
        labels.astype(int)
    ]

    def compute_out_of_fold_savings(
        fold: int, level: float
    ) -> tuple[np.ndarray, np.ndarray]:
        holdout_indices = np.flatnonzero(folds == fold)
        holdout = [encoded[index] for index in holdout_indices]
        dictionaries = _train_dictionaries(
            vocabulary, term_counts.sum(axis=0) - term_counts[fold], level
        )
        local_indices, savings = dictionaries.savings(
            np.concatenate(holdout), np.cumsum([0, *map(len, holdout)])
        )
        return holdout_indices[local_indices], savings

    def calibrate_threshold(level: float) -> tuple[int, np.ndarray]:
        text_indices, savings = map(
            np.concatenate,
            zip(
                *(compute_out_of_fold_savings(fold, level) for fold in np.unique(folds))
            ),
        )
        candidates = {
            threshold: _window_counts(text_indices, savings, threshold, len(encoded))
            for threshold in THRESHOLDS
        }
        return min(
            candidates.items(),
            key=lambda item: _fit_logistic_regression(item[1], labels, weights)[1],
        )

    thresholds, features = zip(*map(calibrate_threshold, EVIDENCE_LEVELS))
    dictionaries = [
        _train_dictionaries(vocabulary, term_counts.sum(axis=0), level)
        for level in EVIDENCE_LEVELS
    ]
    return ToxicityModel(
        dictionaries,
        list(thresholds),
        _fit_logistic_regression(np.hstack(features), labels, weights)[0],
    )


def _drop_near_duplicates(encoded: list[np.ndarray]) -> list[int]:
    """Return the index of one text per near-duplicate group, using MinHash.

    Without deduplication, every word of a heavily duplicated text would appear class-specific.
    """
    seen, unique_indices = set(), []
    salts = mix64(np.arange(1, 9, dtype=np.uint64))[:, None]
    for index, codes in enumerate(encoded):
        shingles = hash_combine(codes, np.roll(codes, 1), np.roll(codes, 2))
        minhashes = mix64(shingles ^ salts).min(axis=1, initial=np.iinfo(np.uint64).max)
        band_hashes = hash_combine(minhashes[0::2], minhashes[1::2]).tolist()
        if seen.isdisjoint(band_hashes):
            unique_indices.append(index)
        seen.update(band_hashes)
    return unique_indices


def _count_terms(
    encoded: list[np.ndarray], folds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and the term counts, indexed by fold, class and word."""
    vocabulary = np.unique(np.concatenate(encoded))
    term_counts = np.zeros((FOLDS, 2, len(vocabulary)), np.int32)
    for codes, fold, is_toxic in zip(encoded, folds, labels):
        words, counts = np.unique(codes, return_counts=True)
        term_counts[
            fold, int(is_toxic), np.searchsorted(vocabulary, words)
        ] += np.minimum(counts, MAX_TERM_FREQUENCY)
    return vocabulary, term_counts


def _train_dictionaries(
    vocabulary: np.ndarray, term_counts: np.ndarray, min_evidence: float
) -> Dictionaries:
    """Build each dictionary from its class-specific words (by likelihood-ratio test), followed by common words."""
    totals = term_counts.sum(axis=1, keepdims=True) + 1
    pooled = term_counts.sum(axis=0)
    expected = np.maximum(pooled, 1) * totals / totals.sum()
    log_likelihood_ratio = (
        term_counts * np.log(np.maximum(term_counts, 1) / expected)
    ).sum(axis=0)
    rates = term_counts / totals
    is_class_specific = (log_likelihood_ratio >= min_evidence) & (
        rates >= MIN_RATE_RATIO * rates[::-1]
    )

    neutral = np.flatnonzero(~is_class_specific.any(axis=0))
    common = vocabulary[
        neutral[np.argsort(pooled[neutral], kind="stable")[-COMMON_WORDS:]]
    ]
    non_toxic, toxic = (
        np.concatenate([vocabulary[mask], common]).tobytes()
        for mask in is_class_specific
    )
    return Dictionaries(toxic, non_toxic)


def _compressed_lengths(windows: list[bytes], content: bytes) -> np.ndarray:
    # Pad the content, because zstandard does not index either end of a dictionary.
    dictionary = zstandard.ZstdCompressionDict(
        b"\xff" * 8 + content + b"\xff" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    bits = max(14, len(content).bit_length() + 1)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        window_log=bits,
        hash_log=bits,
        chain_log=bits,
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _window_counts(
    text_indices: np.ndarray, savings: np.ndarray, threshold: int, num_texts: int
) -> np.ndarray:
    """Build per-text features: whether any window is toxic, the log toxic count, and the log total window count.

    The last is zero if no window is toxic. It accounts for longer texts producing more false positives.
    """
    totals = np.bincount(text_indices, minlength=num_texts)
    hits = np.bincount(text_indices[savings >= threshold], minlength=num_texts)
    return np.column_stack([hits > 0, np.log1p(hits), (hits > 0) * np.log1p(totals)])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with a small L2 penalty by Newton's method, and return the coefficients and loss."""
    features = np.column_stack([np.ones(len(features)), features])
    l2_penalty = 0.05
    coefs = np.zeros(features.shape[1])
    weights = weights / weights.mean()
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * coefs
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(coefs))
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs, float(
        weights @ np.logaddexp(0, np.where(labels, -1, 1) * (features @ coefs))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
