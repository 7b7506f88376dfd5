import random
from collections import Counter

import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.mixing import fit_mix, sample_mix
from tests.llm.support import with_clashing_columns
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_final_plan,
    create_df,
    collect_sorted_rows,
)

SCHEMA = "doc_id bigint, source string, lang string, subject string, words bigint"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "subject": {"news": 1, "law": 1},
}


def corpus(count):
    """Generate mostly web documents, most of them English, so the source and language targets compete."""
    rng = random.Random(0)
    for doc_id in range(count):
        source = rng.choice(["web"] * 4 + ["books", None])
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.5) else "de"
        yield doc_id, source, lang, rng.choice(["news", "news", "law"]), rng.randint(
            1, 200
        )


def compute_proportions(rows, dimension, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.words * row[weight_column]
    return {value: total / totals.total() for value, total in totals.items()}


@pytest.mark.parametrize("token_share", [0.1, 0.5])
def test_expected_and_sampled_tokens_match_target_marginals(spark, token_share):
    docs = create_df(spark, SCHEMA, corpus(30_000))
    rows = sample_mix(docs, fit_mix(docs, TARGETS, token_share, "words")).collect()
    assert any(row.probability == 1 for row in rows) == (token_share == 0.5)
    for dimension, weights in TARGETS.items():
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_proportions(rows, dimension, "probability") == pytest.approx(
            expected, rel=0.01
        )
        assert compute_proportions(rows, dimension, "sampled") == pytest.approx(
            expected, abs=0.03
        )
    sampled_tokens = sum(row.words for row in rows if row.sampled)
    assert sampled_tokens / sum(row.words for row in rows) == pytest.approx(
        token_share, rel=0.05
    )


def test_probabilities_match_reference_raking(spark):
    counts = np.array([[700.0, 100], [50, 150]])
    docs = create_df(
        spark,
        SCHEMA,
        [
            (0, *map(str, cell), None, int(count))
            for cell, count in np.ndenumerate(counts)
        ],
    )
    fitted = counts.copy()
    for _ in range(200):
        fitted *= 50 / fitted.sum(axis=1, keepdims=True)
        fitted *= 50 / fitted.sum(axis=0, keepdims=True)
    mix = fit_mix(docs, {"source": 0.0, "lang": 0.0}, 0.1, "words", tolerance=0.001)
    actual = [
        row[-1]
        for row in collect_sorted_rows(
            sample_mix(docs, mix).select("source", "lang", "probability")
        )
    ]
    assert actual == pytest.approx((fitted / counts).ravel(), rel=0.005)


def test_handles_edge_case_rows_rare_values_and_values_without_targets(spark):
    rows = [(doc_id, "web", None, None, 100) for doc_id in range(100)]
    rows += [(100, "rare", None, None, 5)] * 2 + [
        (101, "unlisted", None, None, 90),
        (None, "web", None, None, None),
    ]
    docs = with_clashing_columns(create_df(spark, SCHEMA, rows))
    mix = fit_mix(docs, {"lang": 1.0, "source": {"web": 1, "rare": 1}}, 0.4, "words")
    result = sample_mix(docs, mix)
    assert result.columns == [
        *docs.columns,
        "probability",
        "sampled",
    ] and result.count() == len(rows)
    probabilities = dict(result.select("source", "probability").collect())
    assert probabilities == pytest.approx({"web": 0.202, "rare": 1, "unlisted": 0})
    assert (
        collect_sorted_rows(result)
        == collect_sorted_rows(sample_mix(docs.repartition(7), mix))
        != collect_sorted_rows(sample_mix(docs, mix, seed=1))
    )


def test_sample_is_unchanged_when_cells_exceed_broadcast_limit(
    spark, configure, monkeypatch
):
    docs = with_clashing_columns(create_df(spark, SCHEMA, corpus(500)))
    mix = fit_mix(docs, {"source": 0.5}, 0.3, "words")
    broadcast_result = collect_sorted_rows(sample_mix(docs, mix))
    configure(CLUSTER_LIKE_CONF)
    monkeypatch.setattr("daybook.llm.mixing.MOST_BROADCAST_ROWS", 0)
    assert collect_sorted_rows(sample_mix(docs, mix)) == broadcast_result


@pytest.mark.parametrize("hot_id", [None, 7])
def test_rows_sharing_a_hot_id_are_sampled_at_target_rate(spark, hot_id):
    rows = [(doc_id, "web", None, None, 10) for doc_id in range(100, 6100)] + [
        (hot_id, "spam", None, None, 10)
    ] * 3000
    docs = create_df(spark, SCHEMA, rows)
    sample = sample_mix(
        docs, fit_mix(docs, {"source": {"web": 3, "spam": 1}}, 0.4, "words")
    ).filter("sampled")
    assert dict(sample.groupBy("source").count().collect()) == pytest.approx(
        {"web": 2700, "spam": 900}, rel=0.1
    )


def test_reports_gap_for_contradictory_targets(spark):
    docs = create_df(
        spark, SCHEMA, [(1, "web", "en", None, 100), (2, "books", "de", None, 100)]
    )
    assert (
        fit_mix(
            docs,
            {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "de": 3}},
            0.2,
            "words",
        ).gap
        > 0.5
    )


def test_query_returns_every_document_without_python_udfs(spark, sample_folder):
    result = queries.raked_mix(spark, sample_folder)
    rows = result.collect()
    assert len(rows) == spark.read.parquet(f"{sample_folder}/documents.parquet").count()
    expected_tokens = sum(row.tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        0.6 * sum(row.tokens for row in rows), rel=0.01
    )
    assert "Python" not in get_final_plan(result) and "Arrow" not in get_final_plan(
        result
    )
