"""Tests for PII detection and redaction. Every name, address, number and credential here is synthetic."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from daybook.llm import queries
from daybook.llm.pii import SPANS_SCHEMA, detect_pii, fit_tagger, redact_spans
from daybook.llm.pii_examples import generate_synthetic_examples
from daybook.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from daybook.llm.skip_chain import SkipChainCrf, Tokens
from daybook.llm.stages import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(digits):
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn_check(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def found_in(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.spans([text])[0]]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        documents(
            spark,
            [
                None,
                *(generate_text(200, seed).capitalize() + "." for seed in range(300)),
            ],
        )
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@. -+(é1",
                "x@y.z",
                "1.2.",
                "0255",
                "256",
                "4111 1111 1111 1111",
                "+49 30 1234",
            ]
        )
    )
)
@settings(max_examples=1000, deadline=None)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_patterns_handle_very_long_character_runs():
    assert find_pattern_spans("a" * 10**6 + "@ " + "7" * 10**6 + ".1.1.1") == []


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng, size = np.random.default_rng(1), 7
    skip_weights = np.array([[1.0, -1, -1], [-1, 1, -1], [-1, -1, 1]])
    crf = SkipChainCrf(
        pd.Index(range(size)),
        2 * rng.normal(size=(size + 1, 3)),
        rng.normal(size=(3, 3)),
        skip_weights,
    )
    exact = np.zeros((3, size))
    for labels in map(np.array, itertools.product(range(3), repeat=size)):
        score = (
            crf.unary[range(size), labels].sum()
            + crf.chain[labels[:-1], labels[1:]].sum()
        )
        exact[labels, range(size)] += np.exp(score + skip_weights[labels[0], labels[6]])
    tokens = Tokens(
        np.arange(size)[None], np.zeros(size, int), np.array([0, 6]), np.array([5, 5])
    )
    assert np.allclose(crf.beliefs(tokens), exact / exact.sum(axis=0), atol=0.01)


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions(tagger):
    text = f"so Okafor left {generate_text(3000, 1)} with Dr. Okafor and then {generate_text(3000, 2)} in Lisbon met OKAFOR again"
    assert found_in(tagger, text) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    linear_chain_tagger = replace(
        tagger, field=replace(tagger.field, skip=np.zeros_like(tagger.field.skip))
    )
    assert found_in(linear_chain_tagger, text) == [("name", "Okafor")]


def test_repeated_mentions_are_tagged_only_with_context_cue_in_same_text(tagger):
    mentions = " ".join(f"{generate_text(9, seed)} Okafor" for seed in range(200))
    spans_with_cue, spans_without_cue = tagger.spans(
        [f"ask Dr. Okafor about {mentions}", mentions]
    )
    assert len(spans_with_cue) == 201 and spans_without_cue == []


def test_held_out_examples_are_tagged_accurately(tagger):
    examples = generate_synthetic_examples(
        [generate_text(60, seed) for seed in range(500, 700)], 200, seed=5
    )

    def get_covered_positions(spans_per_text):
        return {
            (text_index, pos)
            for text_index, spans in enumerate(spans_per_text)
            for _, start, end in spans
            for pos in range(start, end)
        }

    expected = get_covered_positions(spans for _, spans in examples)
    predicted = get_covered_positions(tagger.spans([text for text, _ in examples]))
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_redacts_pii_and_preserves_edge_case_rows(spark, tagger):
    text = "\U0001f600 write to ann@example.org or a@10.0.0.1 with password=hunter22 by 2031-01-12"
    result = detect_pii(
        with_clashing_columns(documents(spark, [text, text, *EDGE_CASE_TEXTS])), tagger
    )
    redacted = collect_ordered_by_id(
        result.withColumn("text", redact_spans(col("text"), col("personal"))), "text"
    )
    assert (
        redacted[:2]
        == [
            "\U0001f600 write to [EMAIL] or [EMAIL] with password=[SECRET] by 2031-01-12"
        ]
        * 2
    )
    assert redacted[2:] == EDGE_CASE_TEXTS and preserves_clashing_columns(result)


def test_redaction_handles_many_spans_and_null_inputs(spark):
    count = 100_000
    spans = [("name", 10 * i + 2, 10 * i + 9) for i in reversed(range(count))]
    rows = [
        (1, "\U0001f600 Zoë Roe " * count, spans),
        (2, "plain", None),
        (3, None, spans[:1]),
    ]
    docs = create_df(spark, f"doc_id bigint, text string, spans {SPANS_SCHEMA}", rows)
    redacted = collect_ordered_by_id(
        docs.select("doc_id", redact_spans(col("text"), col("spans")).alias("text")),
        "text",
    )
    assert redacted == ["\U0001f600 [NAME] " * count, "plain", None]


def test_query_keeps_pattern_matches_with_few_false_positives(spark, sample_folder):
    texts = collect_ordered_by_id(read_table(spark, sample_folder, "documents"), "text")
    rows = sorted(queries.personal_data(spark, sample_folder).collect())
    false_positives = 0
    for text, row in zip(texts, rows, strict=True):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row.spans.startswith(serialized_spans)
            and row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERN_KINDS
        )
        assert 'token = "' not in text or "secret" in row.spans
        false_positives += bool(row.spans) and not extract_digits(text)
    assert false_positives <= 0.002 * len(texts)
