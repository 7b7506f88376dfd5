"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix, and shard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import stages
from daybook.scratch import stage_result

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_sources),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared folder, then the previous stage's output is deleted.
    """
    docs = stages.read_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage_fn in STAGES:
        result = stage_result(partial(stage_fn, spark, docs, sf_dir))
        if previous_result:
            previous_result.folder.remove()
        docs, previous_result = result.rows, result
    return docs
