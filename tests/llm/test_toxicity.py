import random

import pytest
from pyspark.sql.functions import avg, col

from daybook.llm import queries, stages
from daybook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import create_df

# Made-up words used as placeholders for abusive language.
INSULTS = ["grobnik", "snarfle", "blort", "quaggle"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def corpus(seeds):
    """Generate texts and their labels, where every fifth text is toxic."""
    texts = []
    for seed in seeds:
        rng = random.Random(seed)
        tokens = words(rng.randint(20, 300), seed)
        for _ in range(1 + len(tokens) // 80 if seed % 5 == 0 else 0):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        texts.append(" ".join(tokens))
    return texts, [int(seed % 5 == 0) for seed in seeds]


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_labels = corpus(range(600))
    # Many near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    near_duplicates = [
        f"{generate_text(150, 7000)} blort harmless {i}" for i in range(200)
    ]
    return fit_toxicity(
        documents(spark, texts + near_duplicates),
        create_df(
            spark, LABELS_SCHEMA, enumerate(toxic_labels + [1] * len(near_duplicates))
        ),
    )


def test_unseen_documents_are_classified_correctly(spark, model):
    texts, toxic_labels = corpus(range(1000, 1500))
    scores = collect_ordered_by_id(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert (
        sum((score >= 0.7) != label for score, label in zip(scores, toxic_labels)) <= 2
    )


def test_flags_abuse_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    abusive_text = generate_text(20_000, 1) + "".join(
        f" {generate_text(30, 2)} {insult.upper()}!" for insult in INSULTS
    )
    texts = [
        abusive_text,
        abusive_text,
        generate_text(150, 7000) + " harmless",
        *EDGE_CASE_TEXTS,
    ]
    result = score_toxicity(with_clashing_columns(documents(spark, texts)), model)
    first_score, second_score, *benign_scores = collect_ordered_by_id(
        result, "toxicity"
    )
    assert 0.7 <= first_score == second_score <= 1 and all(
        0 <= score < 0.3 for score in benign_scores
    )
    assert preserves_clashing_columns(result)


@pytest.mark.parametrize(
    "labels",
    [[], [(0, None), (None, 1), (1, 7)], [(0, 0), (0, 0), (1, 0), (3, 0), (4, 0)]],
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = collect_ordered_by_id(
        score_toxicity(
            docs, fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))
        ),
        "toxicity",
    )
    assert all(0 <= score <= 0.5 for score in scores)


def test_holdout_labels_do_not_leak_into_training(spark):
    texts, toxic_labels = corpus(range(300))
    docs = documents(spark, texts)
    labels_df = create_df(spark, LABELS_SCHEMA, enumerate(toxic_labels))
    flipped_df = labels_df.withColumn(
        "toxic", col("toxic").bitwiseXOR(stages.is_holdout(col("doc_id")).cast("int"))
    )
    baseline_model = stages.train_toxicity_model(docs, labels_df)
    flipped_model = stages.train_toxicity_model(docs.repartition(5), flipped_df)
    assert baseline_model.dictionaries == flipped_model.dictionaries and list(
        baseline_model.curve
    ) == list(flipped_model.curve)


def test_query_is_accurate_on_holdout_documents(spark, sample_folder):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    holdout_df = queries.toxicity_scores(spark, folder).filter("held_out")
    grouped_by_label = holdout_df.join(
        stages.read_table(spark, folder, "labels"), "doc_id"
    ).groupBy("toxic")
    positive_rates = dict(grouped_by_label.agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.005
