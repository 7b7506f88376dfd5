"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side form its
completion, with a loss mask that marks the tokens to train on.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.chat_template import ChatTemplate
from daybook.llm.frames import sanitise_text
from daybook.operators.skew import apply_by_key_size, lookup_join
from daybook.operators.workers import map_batches
from daybook.scratch import materialize

SIDES = ("chosen", "rejected")
EXAMPLE_SCHEMA = (
    "conv_id bigint, part int, prompt_turns int, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)
TURN_NUMBERS_PER_PAGE = 4096
RENDER_BATCH_SIZE = 64


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    ranks: Mapping[bytes, int],
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair chosen and rejected conversations (conv_id, turn, role, text) by id and render them as `EXAMPLE_SCHEMA`.

    `ranks` is a vocabulary from `load_ranks`. Turns are compared by role and text, ordered by turn number
    (nulls last) with ties broken by role and text. Rows are deduplicated, a null role becomes "unknown",
    and rows with a null `conv_id` are dropped. A side that is missing or ends within the prompt has an
    empty completion; if the conversations are identical, both completions are empty.

    Each pair produces one row with `part` 0 unless it exceeds `turns_per_part`. Longer pairs are split so that
    no task collects a whole pair; concatenate each column in `part` order to reconstruct it.
    """
    turns = _normalise_turns(chosen, SIDES[0]).union(
        _normalise_turns(rejected, SIDES[1])
    )
    parts = apply_by_key_size(
        turns,
        ["conv_id"],
        partial(_split_short_conversations, turns_per_part),
        partial(_split_long_conversations, turns_per_part),
    )
    has_diverged = coalesce(col("part") > col("fork"), lit(False))
    parts = parts.select(
        "conv_id",
        "part",
        when(has_diverged, 0).otherwise(col("alike")).alias("alike"),
        *SIDES,
    )
    return map_batches(
        parts,
        partial(_render, ranks, to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA))),
        EXAMPLE_SCHEMA,
    )


def _normalise_turns(df: DataFrame, side: str) -> DataFrame:
    return df.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        lit(side).alias("side"),
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        sanitise_text(coalesce("role", lit("unknown"))).alias("role"),
        sanitise_text(col("text")).alias("text"),
    )


def _split_short_conversations(turns_per_part: int, turns: DataFrame) -> DataFrame:
    """Deduplicate, index and group turns into parts with a single shuffle on `conv_id`."""
    indexed = (
        turns.repartition("conv_id")
        .distinct()
        .withColumn("place", _turn_index_within("conv_id", "side"))
    )
    return _group_turns_into_parts(indexed, turns_per_part).withColumn(
        "fork", F.min("fork").over(Window.partitionBy("conv_id"))
    )


def _split_long_conversations(turns_per_part: int, turns: DataFrame) -> DataFrame:
    """Deduplicate, index and group turns into parts, indexing each page of turn numbers separately to avoid skew."""
    page_key = ["conv_id", "side", "page"]
    paged = materialize(
        turns.distinct().withColumn("page", floor(col("turn") / TURN_NUMBERS_PER_PAGE))
    )
    page_offset = F.sum("count").over(
        Window.partitionBy("conv_id", "side").orderBy("page")
    ) - col("count")
    offsets = (
        paged.groupBy(*page_key).count().select(*page_key, page_offset.alias("offset"))
    )
    indexed = paged.join(offsets, page_key).withColumn(
        "place", col("offset") + _turn_index_within(*page_key)
    )
    parts = materialize(_group_turns_into_parts(indexed, turns_per_part))
    return lookup_join(
        parts.drop("fork"),
        parts.groupBy("conv_id").agg(F.min("fork").alias("fork")),
        ["conv_id"],
    )


def _turn_index_within(*partition_cols: str) -> Column:
    return (
        row_number().over(
            Window.partitionBy(*partition_cols).orderBy("turn", "role", "text")
        )
        - 1
    )


def _group_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect both sides' turns per part.

    `alike` is the length of their common prefix. `fork` is the part number if the sides diverge, otherwise null.
    """

    def collect_turns(side: str) -> Column:
        side_turn = when(col("side") == side, struct("place", "role", "text"))
        return sort_array(collect_list(side_turn)).alias(side)

    turns = turns.withColumn("place", col("place").cast("bigint"))
    parts = turns.groupBy(
        "conv_id", floor(col("place") / turns_per_part).cast("int").alias("part")
    )
    turn_matches = zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_length = (array_position(array_append(turn_matches, False), False) - 1).cast(
        "int"
    )
    divergent_part = when(array_contains(turn_matches, False), col("part"))
    return parts.agg(*map(collect_turns, SIDES)).withColumns(
        {"alike": prefix_length, "fork": divergent_part}
    )


def _render(
    ranks: Mapping[bytes, int], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    template = ChatTemplate(ranks)

    def render_example(
        conv_id: int, part: int, alike: int, chosen: list[dict], rejected: list[dict]
    ) -> tuple:
        prompt = template.render(chosen[:alike])
        completions = (
            *template.render(chosen[alike:]),
            *template.render(rejected[alike:]),
        )
        return conv_id, part, alike, prompt.text, prompt.ids, *completions

    for batch in batches:
        for start in range(0, len(batch), RENDER_BATCH_SIZE):
            examples = [
                render_example(**row)
                for row in batch.slice(start, RENDER_BATCH_SIZE).to_pylist()
            ]
            yield pa.record_batch(list(zip(*examples)), schema)
