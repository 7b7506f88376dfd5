"""Pipeline stages that turn raw documents into training shards.

Each stage takes the Spark session, the previous stage's output, and the input folder, from which it reads
only the labelled documents or the `benchmark`. All but the last preserve their input columns, regardless of
column names. Null texts are treated as empty, and an empty input produces an empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size, struct

from daybook.llm.decontamination import find_leaks
from daybook.llm.frames import unused_column_name
from daybook.llm.mixing import fit_mix, sample_mix, classify_topic, word_count
from daybook.llm.sharding import SlotMap, assign_shards
from daybook.llm.simhash import drop_near_duplicates
from daybook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from daybook.scratch import create_scratch_folder
from daybook.warehouse import Warehouse

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
SHARDS = 8
# Exponents applied to raw token counts. They downweight dominant sources strongly, and topics and languages mildly.
MIX_TARGETS = {"topic": 0.9, "lang": 0.8, "source": 0.5}
TOKEN_SHARE = 0.6


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_holdout(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set, whose labels are reserved for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.filter(~is_holdout(col("doc_id"))))


def mixing_columns() -> list[Column | str]:
    text = col("text")
    return [
        "doc_id",
        "source",
        "lang",
        classify_topic(text).alias("topic"),
        word_count(text).alias("tokens"),
    ]


def sample_default_mix(docs: DataFrame) -> DataFrame:
    """Apply `sample_mix` with the default targets. `docs` must contain the `mixing_columns`."""
    return sample_mix(docs, fit_mix(docs, MIX_TARGETS, TOKEN_SHARE))


def build_balanced_slot_map(docs: DataFrame) -> SlotMap:
    """Create a slot map balanced for `docs` in the shared scratch folder.

    For a persistent map, construct `SlotMap` with your own warehouse.
    """
    slot_map = SlotMap(
        Warehouse(docs.sparkSession, create_scratch_folder(docs.sparkSession).location)
    )
    slot_map.rebalance(docs, SHARDS, tolerance=0.0)
    return slot_map


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below `TOXICITY_THRESHOLD`, or all documents if there are no labels."""
    model = train_toxicity_model(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    score_col = unused_column_name(docs, "score")
    return (
        score_toxicity(docs, model, output=score_col)
        .filter(col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id per group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, SIMHASH_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are always kept."""
    leaks_col = unused_column_name(docs, "leaks")
    return (
        find_leaks(docs, read_table(spark, folder, "benchmark"), output=leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample `TOKEN_SHARE` of the corpus by word count, flattening the source, language and topic distributions.

    A null source or language is treated as a separate category. Duplicate rows are sampled independently.
    """
    return (
        sample_default_mix(docs.select(*mixing_columns(), struct("*").alias("row")))
        .filter("sampled")
        .select("row.*")
    )


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add `virtual_slot`, `shard` and `position` to every document, balancing the shards by byte size.

    A null text counts as one byte, and duplicate rows get distinct positions.
    """
    return assign_shards(docs, build_balanced_slot_map(docs))
