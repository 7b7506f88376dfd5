"""Near-duplicate detection with SimHash.

Texts are read once, and only their fingerprints are shuffled. Fingerprints are deduplicated, so a group of
exact duplicates costs a single row. The distinct fingerprints are bucketed into cells of bounded size so that
every near-duplicate pair shares a cell. Each cell is searched with a Gray-order index (`gray_index`) and emits
at most one edge per fingerprint rather than all pairs. Connected components merge the groups across cells.
"""

import random
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from daybook.llm.frames import map_text_chunks, unused_column_name
from daybook.llm.gray_index import GrayIndex
from daybook.operators.columns import union_by_name
from daybook.operators.components import connected_components
from daybook.operators.skew import broadcast_if_small, lookup_join, repartition_evenly
from daybook.operators.workers import map_groups
from daybook.scratch import materialize, stage

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a whole text as a signed 64-bit integer.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are weighted by frequency.
    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: list[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(_simhash(text, shingle_words) for text in texts), np.int64
        )

    return map_text_chunks(compute_fingerprints, text, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, cell_rows: int = 8192
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    `component_id` is the smallest id reachable through fingerprints within Hamming distance `distance` of
    each other. The search is exact. Duplicate input rows produce duplicate output rows. Rows with a null id
    are excluded from matching and get a null component.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, distance, cell_rows)


def group_fingerprints(
    fingerprints: DataFrame, distance: int = 4, cell_rows: int = 8192
) -> DataFrame:
    """Group materialized (doc_id, fingerprint) rows as described in `find_near_duplicate_groups`."""
    rows_with_id = fingerprints.filter(col("doc_id").isNotNull())
    nodes = materialize(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    cells = repartition_evenly(_assign_cells(nodes, distance, cell_rows), "cell")
    id_type = dict(fingerprints.dtypes)["doc_id"]
    edges = map_groups(
        cells, "cell", partial(_link_cell, distance), f"node {id_type}, root {id_type}"
    )
    components = lookup_join(nodes, connected_components(edges), ["node"], "left")
    members = lookup_join(fingerprints, components, ["fingerprint"], "left")
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "node"))
    return members.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and all rows with a null id.

    If several rows share that id, the one whose text sorts first is kept. Texts are shuffled only if the
    number of ids to drop turns out to be too large to broadcast.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, distance).filter(
        col("doc_id").isNotNull()
    )
    key_col = unused_column_name(docs, "key")
    is_duplicate_col = unused_column_name(docs, "is_copy")
    duplicate_flags = groups.groupBy(col("doc_id").alias(key_col)).agg(
        bool_or(col("doc_id") != col("component_id")).alias(is_duplicate_col),
        F.count("*").alias("rows"),
    )
    affected = stage(
        duplicate_flags.filter(col(is_duplicate_col) | (col("rows") > 1)),
        repeated=count_if(~col(is_duplicate_col)),
    )
    duplicate_flags = broadcast_if_small(
        affected.rows.select(key_col, is_duplicate_col), affected.count
    )
    same_id = col("doc_id") == col(key_col)
    unaffected_docs = docs.join(duplicate_flags, same_id, "left_anti")
    if not affected.metrics["repeated"]:
        return unaffected_docs
    repeated_id_docs = docs.join(
        duplicate_flags, same_id & ~col(is_duplicate_col), "left_semi"
    )
    first_row = min_by(struct("*"), coalesce("text", lit("")))
    return unaffected_docs.union(
        repeated_id_docs.groupBy("doc_id")
        .agg(first_row.alias(key_col))
        .select(f"{key_col}.*")
    )


def _simhash(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_cells(fingerprints: DataFrame, distance: int, cell_rows: int) -> DataFrame:
    """Assign distinct fingerprints to `cell` buckets of at most `cell_rows` rows.

    By the pigeonhole principle, two fingerprints within `distance` bits agree on at least one of any
    `distance + 1` disjoint bit masks, so an oversized cell is split once per mask. New masks are drawn at
    every depth, which also breaks up dense clusters.
    """
    finalized = []
    members = fingerprints.withColumn("cell", lit(0).cast("bigint"))
    for depth in count():
        oversized = stage(
            members.groupBy("cell").count().filter(col("count") > cell_rows)
        )
        if not oversized.count:
            return union_by_name(*finalized, members)
        with_counts = lookup_join(members, oversized.rows, ["cell"], "left")
        finalized.append(with_counts.filter(col("count").isNull()).drop("count"))
        num_splits = ceil(2 * col("count") / cell_rows)
        subcell_ids = [
            xxhash64(
                "cell",
                lit(mask),
                pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), num_splits),
            )
            for mask in _build_disjoint_masks(distance + 1, depth)
        ]
        exploded = with_counts.filter(col("count").isNotNull()).withColumn(
            "cell", explode(array(*subcell_ids))
        )
        members = materialize(exploded.drop("count"))


def _build_disjoint_masks(num_masks: int, seed: int) -> list[int]:
    bits = random.Random(seed).sample(
        [-(2**63), *(2**position for position in range(63))], 64
    )
    return [sum(bits[offset::num_masks]) for offset in range(num_masks)]


def _link_cell(distance: int, cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("node")
    roots = GrayIndex(cell["fingerprint"].to_numpy().view(np.uint64)).groups(distance)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "node": cell["node"].take(non_roots),
            "root": cell["node"].take(roots[non_roots]),
        }
    )
