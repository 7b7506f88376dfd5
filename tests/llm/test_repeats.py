import hashlib
import os
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.collection_bwt import CollectionBwt
from daybook.llm.frames import sanitise_text
from daybook.llm.repeats import _remove_runs, remove_duplicate_substrings
from daybook.llm.stages import read_table
from daybook.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import CLUSTER_LIKE_CONF, create_df


def brute_force_deduplicate(texts, length):
    """Return the duplicate byte ranges and remaining bytes of each text by counting all sliding windows."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[start : start + length] for start in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        runs = []
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            runs.append(
                (
                    runs.pop()[0] if runs and runs[-1][1] >= start else start,
                    start + length,
                )
            )
        boundaries = [0, *(boundary for run in runs for boundary in run), len(content)]
        results.append(
            (
                runs,
                b"".join(
                    content[low:high]
                    for low, high in zip(boundaries[::2], boundaries[1::2])
                ),
            )
        )
    return results


def assert_matches_brute_force(result, length):
    rows = result.collect()
    actual = [([tuple(run) for run in row.repeats], bytes(row.kept)) for row in rows]
    assert actual == brute_force_deduplicate([row.text for row in rows], length)


@given(
    st.lists(st.text("ab\x00é", max_size=9).map(str.encode), min_size=1, max_size=6),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=300)
def test_bwt_matches_sorted_suffixes_when_serialized_after_each_round(strings, length):
    bwt = CollectionBwt.begin(strings)
    while len(bwt.columns):
        bwt = CollectionBwt.from_bytes(bwt.advance(1).to_bytes())
    suffixes = sorted(
        (string[offset:], index, offset)
        for index, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    assert list(bwt.before) == [
        strings[index][offset - 1] + 1 if offset else 0 for _, index, offset in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([previous[0], current[0]]))
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    assert list(bwt.common) == [0, *lcp_lengths]

    counts = Counter(
        suffix[:length] for suffix, _, _ in suffixes if len(suffix) >= length
    )
    repeated = {
        (index, offset)
        for suffix, index, offset in suffixes
        if counts[suffix[:length]] > 1
    }
    assert set(zip(*bwt.repeated(length).nonzero())) == repeated


def test_handles_edge_case_texts_boundaries_and_intra_document_duplicates(spark):
    passage = generate_text(200, 1).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{passage[:200]}2",
        f"3{passage[:200]}4",
        f"5{passage[300:499]}6",
        f"7{passage[300:499]}8",
        f"{generate_text(80, 2)} and again {generate_text(80, 2)}",
        # These two differ only in the second byte of their last character, right at the document boundary.
        passage[500:750] + "é",
        passage[500:750] + "è",
        "y" * 200,
        "z" * 201,
    ]
    result = remove_duplicate_substrings(with_clashing_columns(documents(spark, texts)))
    assert_matches_brute_force(result, 200)
    assert collect_ordered_by_id(
        result, "text"
    ) == texts and preserves_clashing_columns(result)


@pytest.mark.parametrize("length", [1, 36])
def test_frequent_passage_is_split_until_it_fits_collection_size(
    spark, configure, length
):
    configure(CLUSTER_LIKE_CONF)
    texts = [
        f"{generate_text(20, seed)} {generate_text(15, 0)} {generate_text(20, 100 + seed)}"
        for seed in range(1, 60)
    ]
    docs = documents(spark, texts + [generate_text(40, 500)] * 30)
    assert_matches_brute_force(
        remove_duplicate_substrings(
            docs, length, collection_size=3, rounds_per_pass=25
        ),
        length,
    )


def test_detects_duplicates_across_hashing_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr("daybook.llm.repeats.WINDOWS_AT_ONCE", 250)
    texts = [
        f"{generate_text(30 * seed, seed)} {generate_text(120, 0)} {generate_text(70, 10 + seed)}"
        for seed in range(1, 4)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, [*texts, "short"]).coalesce(1)),
        200,
    )


def test_removes_thousands_of_runs_from_one_text_quickly(spark):
    num_runs = 4000
    runs_type = "array<struct<start: int, end: int>>"
    row = ("é" + "a" * 498) * num_runs, [
        (500 * i + 10, 500 * i + 210) for i in range(num_runs)
    ]
    df = materialize(create_df(spark, f"text string, runs {runs_type}", [row]))
    start_time = time.monotonic()
    remaining_bytes = df.select(
        _remove_runs(sanitise_text(df.text).cast("binary"), df.runs)
    ).first()[0]
    assert (
        time.monotonic() - start_time < 10
        and bytes(remaining_bytes) == ("é" + "a" * 298).encode() * num_runs
    )


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    rows = [
        (1, generate_text(60, 1)),
        (1, generate_text(60, 1)),
        (2, generate_text(60, 2)),
        (2, generate_text(90, 3)),
        (None, generate_text(60, 3)),
    ]
    result = remove_duplicate_substrings(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    assert result.count() == len(rows)
    assert_matches_brute_force(result, 200)


def test_query_matches_brute_force(spark, sample_folder):
    texts = collect_ordered_by_id(read_table(spark, sample_folder, "documents"), "text")
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(runs),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for text, (runs, remaining_bytes) in zip(
            texts, brute_force_deduplicate(texts, 200)
        )
    ]
    assert [
        row[1:]
        for row in sorted(queries.repeated_passages(spark, sample_folder).collect())
    ] == expected
