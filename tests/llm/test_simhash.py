import random
import re

import numpy as np
import pytest
import xxhash

from daybook.llm import queries
from daybook.llm.gray_index import GrayIndex, gray_rank
from daybook.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from daybook.llm.stages import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import CLUSTER_LIKE_CONF, create_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_clustered_fingerprints(count, seed):
    """Generate random fingerprints, a dense cluster, and chains with steps on either side of the Hamming threshold."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        base = rng.choice(
            [rng.getrandbits(64), fingerprints[-1], fingerprints[-1], 0xDEADBEEF]
        )
        fingerprints.append(
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([0, 2, 4, 4, 5]))
            )
        )
    return fingerprints[:count]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize(
    "count, distance", [(1, 4), (2, 64), (17, 4), (3000, 0), (3000, 4), (600, 9)]
)
def test_index_returns_each_pair_within_hamming_distance_once(count, distance):
    values = np.array(generate_clustered_fingerprints(count, count), np.uint64)
    index = GrayIndex(values)
    pairs = sorted(
        tuple(sorted(pair))
        for batch in index.close_pairs(distance)
        for pair in zip(*batch)
    )
    assert pairs == list(
        zip(
            *np.triu(
                np.bitwise_count(values[:, None] ^ values) <= distance, 1
            ).nonzero()
        )
    )
    assert index.groups(distance).tolist() == reference_components(values, distance)


def test_repeatedly_splitting_oversized_cells_preserves_connected_components(
    spark, configure
):
    configure(CLUSTER_LIKE_CONF)
    fingerprints = generate_clustered_fingerprints(1500, 1) + [0xDEADBEEF] * 700
    df = create_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        enumerate(np.array(fingerprints, np.uint64).view(np.int64)),
    )
    assert collect_ordered_by_id(
        group_fingerprints(df, cell_rows=60), "component_id"
    ) == reference_components(fingerprints)


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "A b", "a\x0bB", "É b", "é\xa0b", "a b c d e"]
    result = find_near_duplicate_groups(documents(spark, texts))
    expected = [reference_fingerprint(text) for text in texts]
    assert [
        value % 2**64 for value in collect_ordered_by_id(result, "fingerprint")
    ] == expected
    assert collect_ordered_by_id(result, "component_id") == reference_components(
        expected
    )


def test_keeps_one_document_per_group_with_duplicate_rows(spark):
    text = generate_text(3000, 1)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, text),
        (4, generate_text(50, 2)),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(create_df(spark, "doc_id bigint, text string", rows))
    )
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "3",
        "4",
        "None",
    ]
    assert preserves_clashing_columns(deduplicated_df)


def test_query_matches_brute_force(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    ids = collect_ordered_by_id(docs, "doc_id")
    fingerprints = [
        reference_fingerprint(text) for text in collect_ordered_by_id(docs, "text")
    ]
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(
            ids, fingerprints, reference_components(fingerprints)
        )
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_folder).collect()))
        == expected
    )
