"""Detect benchmark contamination in documents, including near matches with edited words.

Each item-length window of a document is embedded with random walks (`cgk`) and looked up in hash tables of
the item embeddings. Each candidate is then verified by its exact word-level edit distance. A count filter
skips embedding only for windows that provably cannot match: one edit removes at most two of an item's
bigrams.

The benchmark index is shipped to the executors, so the search needs no shuffle. A large benchmark is split
into blocks, with one pass per block, so that no process holds more than one block's index at a time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from daybook.llm.arrays import hash_combine, matches, ranges
from daybook.llm.cgk import CgkEmbeddings, find_best_match
from daybook.llm.frames import map_text_chunks, sanitise_text, join_lookup
from daybook.llm.words import Words, split_words
from daybook.operators.columns import union_by_name
from daybook.scratch import materialize, staged

LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: int, start: int, end: int>>"
# Longer items are split into equal passages. Any match for the whole item matches one passage at least as closely.
MAX_PASSAGE_WORDS = 64
WINDOWS_AT_ONCE = 256
ID_BYTES = 8

Leak = tuple[int | None, int, int, int]


@dataclass(frozen=True)
class LeakSettings:
    """Matching thresholds for leak detection.

    A leak differs from its item in at most `edit_share` of the words, ignoring case and punctuation.
    `recall` is the target recall at that maximum distance; exact matches are always found.
    Items shorter than `fewest_words` words are skipped because they can match by chance.
    """

    edit_share: float = 0.25
    recall: float = 0.99
    fewest_words: int = 4

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share <= 0.3
            and 0 < self.recall < 1
            and self.fewest_words >= 2
        ):
            raise ValueError(
                f"need edit_share in [0, 0.3], recall in (0, 1) and fewest_words from 2: {self}"
            )

    def edits(self, length: int) -> int:
        """Return the maximum edits for an item of `length` words, leaving at least `fewest_words` unchanged."""
        return max(0, min(int(length * self.edit_share), length - self.fewest_words))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    text_col: str = "text",
    output: str = "leaks",
    block_bytes: int = 2**22,
) -> DataFrame:
    """Add a `LEAKS_SCHEMA` column of matches against `benchmark` (item_id, text), with offsets in code points.

    Items are deduplicated, and null or empty items never match. For consecutive copies of an item, only the
    best match is reported. The benchmark's size is computed, and it is indexed in blocks of about `block_bytes`.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitise_text(col("text")).alias("text")
    ).distinct()
    with staged(items, size=F.sum(octet_length("text") + ID_BYTES)) as staged_items:
        num_blocks = math.ceil((staged_items.metrics["size"] or 1) / block_bytes)

        def find_block_leaks(block: int) -> Column:
            block_items = staged_items.rows.where(
                pmod(xxhash64("item_id", "text"), num_blocks) == block
            )
            return map_text_chunks(
                BenchmarkIndex(block_items.collect(), settings).search,
                col(text_col),
                LEAKS_SCHEMA,
            )

        if num_blocks == 1:
            return docs.withColumn(output, sort_array(find_block_leaks(0)))
        digest = sha2(sanitise_text(col(text_col)), 256)
        block_dfs = (
            docs.select(digest, find_block_leaks(block)).toDF("digest", "leaks")
            for block in range(num_blocks)
        )
        matched_df = union_by_name(
            *(materialize(df.where(size("leaks") > 0).distinct()) for df in block_dfs)
        )
    leaks_df = materialize(
        matched_df.groupBy("digest").agg(
            sort_array(flatten(collect_list("leaks"))).alias("leaks")
        )
    )
    return join_lookup(docs, digest, leaks_df, output).withColumn(
        output, coalesce(output, array())
    )


class PassageIndex:
    """Locality-sensitive hash (LSH) tables for benchmark passages of the same length."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        codes: Sequence[np.ndarray],
        settings: LeakSettings,
    ):
        self.item_ids = item_ids
        self.codes = np.stack(codes)
        self.length = self.codes.shape[1]
        self.edits = settings.edits(self.length)
        self.walks = CgkEmbeddings.reaching(settings.recall, self.length, self.edits)
        keys = np.concatenate(
            [self.walks.keys(batch) for batch in _split_into_batches(self.codes)]
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.passages = (order // keys.shape[1]).astype(np.int32)
        self.word_pairs = np.unique(hash_combine(self.codes[:, :-1], self.codes[:, 1:]))
        self.fewest_pairs = (
            self._distinct_known_pairs(self.codes).min() - 2 * self.edits
        )

    def search(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[Leak]:
        """Yield verified matches, with word offsets, for the windows at `starts`. Windows may extend past the text."""
        padded = np.pad(codes, self.length)
        candidates = defaultdict(set)
        for batch in _split_into_batches(starts):
            for passage, window in self._collisions(
                padded[batch[:, None] + self.length + np.arange(self.length)]
            ):
                candidates[passage].add(batch[window])
        for passage, offsets in candidates.items():
            offsets = np.array(sorted(offsets))
            for cluster in np.split(
                offsets, np.flatnonzero(np.diff(offsets) > self.length) + 1
            ):
                low = max(0, cluster[0] - 2 * self.edits)
                high = cluster[-1] + self.length + 3 * self.edits
                edits, start, end = find_best_match(
                    self.codes[passage], codes[low:high]
                )
                if edits <= self.edits:
                    yield self.item_ids[passage], edits, low + start, low + end

    def _collisions(self, windows: np.ndarray) -> set[tuple[int, int]]:
        """Return the (passage, window) index pairs that share a bucket in any hash table."""
        eligible = np.flatnonzero(
            self._distinct_known_pairs(windows) >= self.fewest_pairs
        )
        if not len(eligible):
            return set()
        keys = self.walks.keys(windows[eligible])
        probes, entries = matches(self.keys, keys.ravel())
        return set(
            zip(
                self.passages[entries].tolist(),
                eligible[probes // keys.shape[1]].tolist(),
            )
        )

    def _distinct_known_pairs(self, windows: np.ndarray) -> np.ndarray:
        bigrams = np.sort(hash_combine(windows[:, :-1], windows[:, 1:]), axis=1)
        is_match = (
            self.word_pairs.take(np.searchsorted(self.word_pairs, bigrams), mode="clip")
            == bigrams
        )
        is_match[:, 1:] &= bigrams[:, 1:] != bigrams[:, :-1]
        return is_match.sum(axis=1)


class BenchmarkIndex:
    """Index for one block of items: passages grouped by length, plus an inverted index from bigram to group."""

    def __init__(self, items: Sequence[tuple[int | None, str]], settings: LeakSettings):
        by_length = defaultdict(list)
        for item_id, text in items:
            codes = split_words([text]).codes
            if len(codes) >= settings.fewest_words:
                for passage in np.array_split(
                    codes, math.ceil(len(codes) / MAX_PASSAGE_WORDS)
                ):
                    by_length[len(passage)].append((item_id, passage))
        self.groups = [
            PassageIndex(*zip(*passages), settings) for passages in by_length.values()
        ]
        self.reach = np.array([group.length - 2 for group in self.groups], int)
        self.surviving_pairs = np.array(
            [group.length - 1 - 2 * group.edits for group in self.groups], int
        )

        group_bigrams = [group.word_pairs for group in self.groups]
        bigrams = np.concatenate([np.empty(0, np.uint64), *group_bigrams])
        order = np.argsort(bigrams)
        unique_bigrams, offsets = np.unique(bigrams[order], return_index=True)
        self.pairs = pd.Index(unique_bigrams)
        self.pair_bounds = np.append(offsets, len(bigrams))
        self.pair_groups = np.repeat(
            np.arange(len(group_bigrams)),
            np.array([len(x) for x in group_bigrams], int),
        )[order]

    def search(self, texts: list[str]) -> list[list[Leak]]:
        words = split_words(texts)
        leaks = [[] for _ in texts]
        for group, text_id, starts in self._possible_windows(words):
            text_start, text_end = words.bounds[text_id : text_id + 2]
            for item_id, edits, start, end in group.search(
                words.codes[text_start:text_end], starts - text_start
            ):
                leaks[text_id].append(
                    (
                        item_id,
                        edits,
                        *words.span(text_id, text_start + start, text_start + end - 1),
                    )
                )
        return leaks

    def _possible_windows(
        self, words: Words
    ) -> Iterator[tuple[PassageIndex, int, np.ndarray]]:
        """Yield, per length group and text, the start offsets of windows with enough indexed bigrams to match."""
        bigram_ids = self.pairs.get_indexer(
            hash_combine(words.codes[:-1], words.codes[1:])
        )
        offsets = np.flatnonzero(bigram_ids >= 0)
        hits, entries = ranges(
            self.pair_bounds[bigram_ids[offsets]],
            self.pair_bounds[bigram_ids[offsets] + 1],
        )
        groups, offsets = np.divmod(
            np.sort(self.pair_groups[entries] * len(words) + offsets[hits]),
            len(words) or 1,
        )

        right = np.arange(len(offsets)) + self.surviving_pairs[groups] - 1
        left = np.flatnonzero(right < len(offsets))
        right = right[left]
        text_ids = words.owners()[offsets]
        min_starts = offsets[right] - self.reach[groups[left]]
        is_candidate = (
            (groups[left] == groups[right])
            & (text_ids[left] == text_ids[right])
            & (min_starts <= offsets[left])
        )
        left = left[is_candidate]
        min_starts = min_starts[is_candidate]

        boundaries = np.flatnonzero(
            np.diff(groups[left], prepend=-1) | np.diff(text_ids[left], prepend=-1)
        )
        for indices, starts in zip(
            np.split(left, boundaries)[1:], np.split(min_starts, boundaries)[1:]
        ):
            yield self.groups[groups[indices[0]]], text_ids[indices[0]], np.unique(
                ranges(starts, offsets[indices] + 1)[1]
            )


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / WINDOWS_AT_ONCE))
