"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Tokens are summed per cell, a combination of one value from each dimension. Iterative proportional fitting
(Deming and Stephan, 1940) then finds a scaling factor per value by rescaling one dimension at a time to
its targets until convergence. A document's sampling probability scales with the product of its values'
factors and is capped at one. The fit accounts for that cap, so no document is ever duplicated.

Cells and factors stay in Spark because a dimension such as the web host may have millions of values.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    create_map,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
)

from daybook.llm.frames import (
    deterministic_uniform,
    unused_column_name,
    join_lookup,
    with_record_keys,
)
from daybook.operators.columns import any_of
from daybook.operators.skew import MOST_BROADCAST_ROWS, broadcast_if_small
from daybook.scratch import StagedResult, stage

log = logging.getLogger(__name__)

# Either a weight per value (omitted values get zero) or an exponent applied to the original token counts:
# 1 preserves the shares and 0 makes them uniform.
Target = Mapping[str | None, float] | float

# Without a cap, the factor of a fully sampled value would grow without bound.
MAX_FACTOR = 1e12
MAX_STEP_SIZE = 4.0

# Key phrases for topic classification. The first topic with a matching phrase is assigned.
TOPIC_PHRASES = {
    "technical": (' = "', "password=", "();", "#include"),
    "legal": ("Licensed under", "License, version", "Copyright", "rights reserved"),
    "listing": (" | ",),
}


@dataclass(frozen=True)
class Mix:
    """A fitted data mix. `cells` has one `value_<i>` column per dimension, plus `tokens` and `probability`.

    `gap` is the maximum remaining relative error in expected share, over values that are not fully sampled.
    """

    dimensions: Sequence[str]
    cells: StagedResult
    gap: float


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def classify_topic(
    text: Column,
    phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES,
    default: str = "general",
) -> Column:
    """Assign a coarse topic by phrase matching, for corpora without topic labels."""
    topics = [
        when(any_of(*map(text.contains, topic_phrases)), topic)
        for topic, topic_phrases in phrases.items()
    ]
    return coalesce(*topics, lit(default))


def fit_mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    tokens_col: str = "tokens",
    tolerance: float = 0.005,
    max_iterations: int = 30,
) -> Mix:
    """Fit sampling probabilities to `targets`, one per column, for a sample with `token_share` of all tokens.

    Null is treated as its own dimension value, and null or negative token counts as zero. A value with too
    few tokens is fully sampled, leaving the sample under budget. Conflicting targets are approximated, the
    last one most closely; the remaining error is reported in `gap` and logged as a warning.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("need at least one target, and a token_share in (0, 1]")
    dim_cols = [f"value_{i}" for i in range(len(targets))]
    group_keys = [
        _null_safe_key(column).alias(dim_col)
        for column, dim_col in zip(targets, dim_cols)
    ]
    token_counts_df = docs.groupBy(*group_keys).agg(
        F.sum(greatest(tokens_col, lit(0))).alias("tokens")
    )
    cells = stage(token_counts_df, total=F.sum("tokens"))
    budget = token_share * (cells.metrics["total"] or 0)
    margins = {
        dim_col: _init_margin(cells.rows, dim_col, target)
        for dim_col, target in zip(dim_cols, targets.values())
    }

    max_error = float("inf")
    for _ in range(max_iterations):
        for dim_col, previous in margins.items():
            margins[dim_col] = _rescale_margin(
                _apply_margin_factors(cells.rows, margins, token_share),
                dim_col,
                previous,
                budget,
            )
            previous.folder.remove()
        max_error, previous_error = (
            max(margin.metrics["gap"] or 0.0 for margin in margins.values()),
            max_error,
        )
        if max_error <= tolerance or abs(max_error - previous_error) < 0.01 * max_error:
            break
    if max_error > tolerance:
        log.warning("the mix misses its targets by up to %.1f%%", 100 * max_error)
    return Mix(
        list(targets),
        stage(_apply_margin_factors(cells.rows, margins, token_share)),
        max_error,
    )


def sample_mix(docs: DataFrame, mix: Mix, seed: int = 0) -> DataFrame:
    """Add each row's sampling `probability` and a `sampled` flag determined by its `doc_id` and the seed.

    Rows with duplicate or null ids are sampled independently, so they cannot skew the shares.
    Cells not seen during fitting get probability zero.
    """
    record_col = unused_column_name(docs, "record")
    join_key = unused_column_name(docs, "cell")
    dim_cols = [f"value_{i}" for i in range(len(mix.dimensions))]
    cell = array(*map(_null_safe_key, mix.dimensions))
    probabilities_df = mix.cells.rows.select(
        array(*dim_cols).alias(join_key), "probability"
    )
    keyed_df = (
        with_record_keys(docs, record_col, to_json(struct("*")))
        .withColumn(join_key, cell)
        .drop("probability")
    )
    if mix.cells.count <= MOST_BROADCAST_ROWS:
        joined_df = keyed_df.join(broadcast(probabilities_df), join_key, "left")
    else:
        joined_df = join_lookup(
            keyed_df, col(join_key), probabilities_df, "probability"
        )
    prob = coalesce("probability", lit(0.0))
    return joined_df.withColumns(
        {
            "probability": prob,
            "sampled": deterministic_uniform(col(record_col), seed) < prob,
        }
    ).drop(record_col, join_key)


def _null_safe_key(column: str | Column) -> Column:
    """Encode a value as a non-null string for use as a join key."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(concat(lit("="), column.cast("string")), lit(""))


def _init_margin(cells: DataFrame, dim_col: str, target: Target) -> StagedResult:
    """Stage each value of one dimension with its target weight and an initial factor of one."""
    if isinstance(target, Mapping):
        if not target or min(target.values()) < 0:
            raise ValueError("weights must be given, and none may be negative")
        map_args = [
            arg
            for value, weight in target.items()
            for arg in (_null_safe_key(lit(value)), lit(float(weight)))
        ]
        weight = try_element_at(create_map(*map_args), col(dim_col))
    else:
        weight = F.pow("available", target)
    weight = coalesce(when(col("available") > 0, weight), lit(0.0))
    totals_df = cells.groupBy(dim_col).agg(F.sum("tokens").alias("available"))
    return stage(
        totals_df.select(dim_col, weight.alias("weight"), lit(1.0).alias("factor")),
        weight=F.sum("weight"),
    )


def _apply_margin_factors(
    cells: DataFrame, margins: Mapping[str, StagedResult], base_probability: float
) -> DataFrame:
    cells = cells.withColumn("probability", lit(base_probability))
    for dim_col, margin in margins.items():
        cells = cells.join(
            broadcast_if_small(margin.rows.select(dim_col, "factor"), margin.count),
            dim_col,
        )
        cells = cells.withColumn(
            "probability", col("probability") * col("factor")
        ).drop("factor")
    return cells.withColumn("probability", least("probability", lit(1.0)))


def _rescale_margin(
    cells: DataFrame, dim_col: str, margin: StagedResult, budget: float
) -> StagedResult:
    """Run one fitting step: scale each value's factor by its ratio of target to expected tokens."""
    expected = col("tokens") * col("probability")
    uncapped = when(col("probability") < 1, expected).otherwise(0.0)
    totals_df = cells.groupBy(dim_col).agg(
        F.sum(expected).alias("expected"), F.sum(uncapped).alias("free")
    )

    target_tokens = col("weight") * (budget / (margin.metrics["weight"] or 1.0))
    ratio = try_divide(target_tokens, col("expected"))
    # Cells capped at probability one do not respond to the factor, so take a larger step to compensate.
    step_size = least(
        coalesce(try_divide("expected", "free"), lit(1.0)), lit(MAX_STEP_SIZE)
    )
    factor = least(
        col("factor") * coalesce(F.pow(ratio, step_size), lit(0.0)), lit(MAX_FACTOR)
    )
    error = when(
        (target_tokens > 0) & ((col("free") > 0) | (ratio < 1)), F.abs(ratio - 1)
    )
    scaled_df = totals_df.join(margin.rows, dim_col).select(
        dim_col, "weight", factor.alias("factor"), error.alias("error")
    )
    return stage(scaled_df, weight=F.sum("weight"), gap=F.max("error"))
