import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from daybook.llm import queries
from daybook.llm.__main__ import main
from daybook.llm.stages import read_table
from daybook.queries.catalog import get_public_functions
from daybook.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_arrow_table, create_df

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
CLEAN = range(400)
TOXIC = range(400, 480)
COPIES = range(480, 490)
LEAKS = range(490, 500)


def write_tables(folder, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def planted_folder(spark, tmp_path_factory):
    # "grobnik" is a made-up placeholder for toxic language.
    texts = [generate_text(3000 if doc_id < 10 else 120, doc_id) for doc_id in CLEAN]
    texts += [
        f"{generate_text(50, doc_id)} grobnik {generate_text(30, 5000 + doc_id)} grobnik"
        for doc_id in TOXIC
    ]
    texts += [texts[doc_id % 10] + " extra" * (doc_id % 2) for doc_id in COPIES]
    texts += [
        f"{generate_text(50, doc_id)} {generate_text(30, 9000 + doc_id % 3)}"
        for doc_id in LEAKS
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (
                doc_id,
                text,
                ["en", "de", None][doc_id % 3],
                f"s{max(doc_id % 8, 3)}",
                len(text),
            )
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(0, len(texts), 2)
        ],
        benchmark=[
            (item_id, generate_text(30, 9000 + item_id)) for item_id in range(3)
        ],
    )


def test_each_stage_removes_only_its_target_documents(spark, planted_folder):
    docs = read_table(spark, planted_folder, "documents")
    results = []
    for _, apply in corpus_pipeline.STAGES:
        results.append(
            materialize(apply(spark, results[-1] if results else docs, planted_folder))
        )
    non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        sorted(row.doc_id for row in df.collect()) for df in results
    )
    assert (non_toxic_ids, deduplicated_ids, decontaminated_ids) == (
        [*CLEAN, *COPIES, *LEAKS],
        [*CLEAN, *LEAKS],
        [*CLEAN],
    )
    assert (
        set(mixed_ids) < set(CLEAN)
        and 0.5 < len(mixed_ids) / len(CLEAN) < 0.7
        and sharded_ids == mixed_ids
    )
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    assert sorted(corpus_pipeline.run(spark, planted_folder).collect()) == sorted(
        results[-1].collect()
    )


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_duplicates_and_clashing_columns(
    spark, planted_folder, name, apply
):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[4], (None, None, None, None, None)]
    docs = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    result = materialize(apply(spark, docs, planted_folder))
    assert result.columns[
        : len(docs.columns)
    ] == docs.columns and preserves_clashing_columns(result)
    assert set() < {tuple(row[:5]) for row in result.collect()} <= set(rows)
    assert name in ("near_duplicates", "mixing") or result.count() == len(rows)


@pytest.mark.parametrize(
    "query", [*get_public_functions(queries).values(), corpus_pipeline.run]
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_cli_writes_output_and_cleans_up_scratch_files(
    spark, planted_folder, tmp_path, scratch
):
    main(
        [
            "repeated_passages",
            "--inputs",
            planted_folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    trimmed = spark.read.parquet(str(tmp_path / "out")).filter("n_removed > 0")
    assert (
        sorted(row.doc_id for row in trimmed.collect()) == [*range(10), *COPIES]
        and scratch() == []
    )
