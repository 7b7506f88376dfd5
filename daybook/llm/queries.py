"""Queries that run the corpus operators with default settings, each as a function of `(spark, folder)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from daybook.llm import stages
from daybook.llm.decontamination import find_leaks
from daybook.llm.main_text import extract_main_text
from daybook.llm.pii import detect_pii, fit_tagger
from daybook.llm.pii_patterns import PATTERN_KINDS
from daybook.llm.repeats import remove_duplicate_substrings
from daybook.llm.sharding import assign_shards, record_size
from daybook.llm.simhash import find_near_duplicate_groups
from daybook.llm.stages import read_table
from daybook.llm.toxicity import score_toxicity
from daybook.llm.vector_search import quantize, top_inner_products
from daybook.scratch import materialize


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, a match digest, and all spans as kind:start:end."""
    docs = read_table(spark, folder, "documents")
    spans = col("personal")
    pattern_spans = F.filter(spans, lambda span: span["kind"].isin(*PATTERN_KINDS))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(column: Column) -> Column:
        return array_join(
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(docs, fit_tagger(docs)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        size(spans).cast("bigint").alias("n_spans"),
    )


def virtual_slot_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by bytes. `slot` is its position within the shard."""
    docs = read_table(spark, folder, "documents")
    text = col("text")
    checksum = crc32(coalesce(text, lit("")).cast("binary"))
    records = docs.select(
        "doc_id", "text", record_size(text).alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(records, stages.build_balanced_slot_map(docs)).select(
        *records.drop("text").columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count, and leaks as item:edits:start:end."""
    doc_leaks = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    leak_strings = transform(
        "leaks",
        lambda leak: concat_ws(":", leak.item_id, leak.edits, leak.start, leak.end),
    )
    return doc_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).alias("n_items"),
        array_min("leaks.edits").alias("fewest_edits"),
        array_join(leak_strings, ",").alias("leaks"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document counts and a digest of the remaining bytes."""
    n_removed = aggregate(
        "repeats",
        lit(0).cast("bigint"),
        lambda total, run: total + run["end"] - run["start"],
    )
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_bytes=200
    ).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def raked_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was selected for the mix."""
    return stages.sample_default_mix(
        materialize(
            read_table(spark, folder, "documents").select(*stages.mixing_columns())
        )
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    model = stages.train_toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, output="score").select(
        "doc_id",
        stages.is_holdout(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= stages.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five others by quantized inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(
        docs, stages.SHINGLE_WORDS, stages.SIMHASH_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
