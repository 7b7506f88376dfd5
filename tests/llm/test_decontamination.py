import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.cgk import CgkEmbeddings, find_best_match
from daybook.llm.decontamination import BenchmarkIndex, LeakSettings, find_leaks
from daybook.llm.stages import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import CLUSTER_LIKE_CONF, get_final_plan, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def edit_distance(pattern, text, anywhere=False):
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for pattern_symbol in pattern:
        previous_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[i + 1] + 1,
                    previous_row[i] + (pattern_symbol != text_symbol),
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for i in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = rng.choice([[], [f"new{i}"], [f"new{i}", tokens[pos]]])
    return tokens


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=7),
    st.lists(st.integers(0, 3), max_size=12),
)
def test_find_best_match_returns_span_with_minimum_edit_distance(pattern, text):
    edits, start, end = find_best_match(np.array(pattern), np.array(text))
    assert (
        edits
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, text[start:end])
    )


def test_cgk_embedding_realigns_after_leading_deletion():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 2**64, 61, np.uint64)
    embeddings = CgkEmbeddings.drawn(60, 200, rng)
    original, shifted, unrelated = embeddings.embed(
        np.stack([symbols[:-1], symbols[1:], ~symbols[1:]])
    )
    assert (original != shifted).mean() < 0.35 and (original != unrelated).mean() > 0.9


def test_search_has_high_recall_and_no_false_positives_against_brute_force():
    rng, settings = random.Random(0), LeakSettings()
    items = [words(rng.randint(8, 60), seed) for seed in range(40)]
    index = BenchmarkIndex(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], settings
    )
    found_count = expected_count = 0
    for trial in range(600):
        item = items[trial % len(items)]
        max_edits = settings.edits(len(item))
        edited_item = apply_random_edits(
            item, max_edits + rng.choice([-1, 0, 0, 0, 2]), rng
        )
        text = (
            words(rng.choice([0, 30]), 1000 + trial)
            + edited_item
            + words(rng.choice([0, 30]), 2000 + trial)
        )
        distance, leaks = (
            edit_distance(item, text, anywhere=True),
            index.search([" ".join(text)])[0],
        )
        assert all(
            item_id == trial % len(items) and distance == edits <= max_edits
            for item_id, edits, _, _ in leaks
        )
        found_count = found_count + bool(leaks)
        expected_count = expected_count + (distance <= max_edits)
    assert expected_count > 400 and found_count / expected_count >= 0.98


@pytest.mark.parametrize("block_bytes", [2**22, 3000])
def test_handles_edge_cases_in_documents_and_benchmark(spark, block_bytes):
    item = generate_text(20, 1)
    long_item = generate_text(1280, 2)
    benchmark = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, long_item),
        (None, generate_text(12, 3)),
    ]
    reformatted_item = item.upper().replace(" ", ",\n")
    halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    texts = [
        f"\U0001f600 {item}!",
        reformatted_item,
        long_item,
        generate_text(12, 3),
        *halves,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(1)
    )
    result = find_leaks(
        docs, create_df(spark, BENCHMARK_SCHEMA, benchmark), block_bytes=block_bytes
    )
    exact_leaks, reformatted_leaks, long_item_leaks, null_id_leaks, *other_leaks = (
        collect_ordered_by_id(result, "leaks")
    )
    assert exact_leaks == [(1, 0, 2, 2 + len(item))] and reformatted_leaks == [
        (1, 0, 0, len(reformatted_item))
    ]
    assert len(long_item_leaks) == 20 and (
        long_item_leaks[0].start,
        long_item_leaks[-1].end,
    ) == (0, len(long_item))
    assert [leak.item_id for leak in null_id_leaks] == [None] and not any(other_leaks)
    assert preserves_clashing_columns(result)


def test_multi_block_benchmark_finds_same_leaks_without_python_udfs_in_plan(
    spark, configure
):
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(seed, generate_text(20, seed)) for seed in range(12)]
    )
    docs = documents(
        spark,
        [" ".join(generate_text(20, seed) for seed in range(12))] * 30
        + [generate_text(20, 3), generate_text(20, 50), None],
    )
    expected = collect_ordered_by_id(find_leaks(docs, benchmark), "leaks")
    configure(CLUSTER_LIKE_CONF)
    result = find_leaks(with_clashing_columns(docs), benchmark, block_bytes=500)
    assert collect_ordered_by_id(result, "leaks") == expected and list(
        map(len, expected)
    ) == [12] * 30 + [1, 0, 0]
    assert "Python" not in get_final_plan(result) and preserves_clashing_columns(result)


@pytest.mark.parametrize("benchmark", [[], [(1, "?")]])
def test_benchmark_without_words_matches_nothing(spark, benchmark):
    result = find_leaks(
        documents(spark, ["a b c d e", None]),
        create_df(spark, BENCHMARK_SCHEMA, benchmark),
    )
    assert collect_ordered_by_id(result, "leaks") == [[], []]


def test_query_reports_zero_edits_exactly_for_documents_containing_an_item(
    spark, sample_folder
):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        normalize(row.text)
        for row in read_table(spark, sample_folder, "benchmark").collect()
    ]
    texts = map(
        normalize,
        collect_ordered_by_id(read_table(spark, sample_folder, "documents"), "text"),
    )
    contains_item = [any(item in text for item in items) for text in texts]
    min_edits = collect_ordered_by_id(
        queries.benchmark_leaks(spark, sample_folder), "fewest_edits"
    )
    assert any(contains_item) and [edits == 0 for edits in min_edits] == contains_item
