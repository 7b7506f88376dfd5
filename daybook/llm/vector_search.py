"""Exact top-k inner product search for a set of queries against all vectors.

Vectors are range-partitioned by norm and packed into blocks of bounded size, as are the queries. The block
with the largest norms is searched first, giving each query a lower bound on its k-th best score. A vector
block is then paired with a query block only if its largest norm could reach one of those bounds, and is
searched bucket by bucket (`norm_buckets`). Only the first block is sent to every task, and each block pair
emits at most k rows per query.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from daybook.llm.arrays import ranges
from daybook.llm.norm_buckets import (
    LOWEST,
    PRUNING_TOLERANCE,
    Vectors,
    find_top_inner_products,
)
from daybook.operators.skew import shuffle_partitions, repartition_evenly
from daybook.operators.workers import map_batches
from daybook.scratch import materialize, stage

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
BLOCK_SCHEMA = "block binary, longest double, shortest double"
# Each task buffers the query blocks of one grid row in memory and streams the vector blocks.
QUERY_BLOCKS_PER_ROW = 128

Batches = Iterator[pa.RecordBatch]


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x), clamped to 64 bits. Return null if any component is not finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_values: int = 2**18
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector` (see `quantize`), so scores are exact, saturating at 64
    bits. Ties go to the smaller id, and a query never matches its own id. Rows with a null id, vector or
    component are ignored, vectors with fewer dimensions are zero-padded, and duplicate ids resolve to the
    lexicographically greatest vector. Each block holds about `block_values` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_valid_vectors_with_norm(queries))
    vectors = materialize(_valid_vectors_with_norm(vectors))
    initial_matches = materialize(
        _search_largest_norm_block(queries, vectors, k, block_values)
    )
    lower_bound = when(count("*") >= k, F.min("score")).alias("floor")
    lower_bounds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
        lower_bound
    )

    # Partition queries by the minimum norm a vector needs to reach the query's lower bound.
    min_norm = coalesce(
        try_divide("floor", col("length") * (1 + PRUNING_TOLERANCE)), lit(0.0)
    )
    query_blocks = _build_blocks(
        queries.join(lower_bounds, "vec_id", "left").withColumn("length", min_norm),
        block_values // 4,
    )
    matches = map_batches(
        _pair_blocks(query_blocks, _build_blocks(vectors, block_values)),
        partial(_search_block_pairs, k),
        MATCH_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _valid_vectors_with_norm(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    vectors = valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    vectors = vectors.agg(F.max(col("vector").cast("array<bigint>")).alias("vector"))
    return vectors.withColumn(
        "length", sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    )


def _search_largest_norm_block(
    queries: DataFrame, vectors: DataFrame, k: int, block_values: int
) -> DataFrame:
    """Find the top matches in a single block of the largest-norm vectors, which is sent to every query task."""
    num_dims = vectors.agg(F.max(size("vector"))).first()[0] or 1
    largest_norm_block = (
        vectors.orderBy(desc("length"), "vec_id")
        .limit(max(k + 1, block_values // 8 // num_dims))
        .toArrow()
    )

    def search_block(batches: Batches) -> Batches:
        for batch in batches:
            lower_bounds = pa.nulls(len(batch), pa.int64())
            yield _top_k_matches(
                pa.table(batch.append_column("floor", lower_bounds)),
                largest_norm_block,
                k,
            )

    return map_batches(queries, search_block, MATCH_SCHEMA)


def _build_blocks(df: DataFrame, block_values: int) -> DataFrame:
    """Pack rows with similar norms into `BLOCK_SCHEMA` blocks. Also partitioning by id avoids skew on equal norms."""
    order = [desc("length"), col("vec_id")]
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return map_batches(
        partitioned, partial(_serialize_blocks, block_values), BLOCK_SCHEMA
    )


def _pair_blocks(query_blocks: DataFrame, vector_blocks: DataFrame) -> DataFrame:
    """Return the candidate (`queries`, `vectors`) block pairs, partitioned over a grid of tasks.

    Each query block is replicated across its grid row, and each vector block across its grid column.
    """
    query_blocks = stage(query_blocks)
    vector_blocks = stage(vector_blocks)
    num_tasks = 4 * shuffle_partitions(query_blocks.rows.sparkSession)
    num_rows = max(
        1,
        min(query_blocks.count, round(num_tasks**0.5)),
        query_blocks.count // QUERY_BLOCKS_PER_ROW,
    )
    num_columns = max(1, min(vector_blocks.count, num_tasks // num_rows))

    def partition_on_grid(
        blocks: DataFrame,
        hash_axis: str,
        num_buckets: int,
        replica_axis: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = blocks.withColumn(hash_axis, pmod(F.hash("block"), num_buckets))
        replicated = bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return repartition_evenly(replicated, "row", "column")

    queries = partition_on_grid(
        query_blocks.rows, "row", num_rows, "column", num_columns
    ).drop("longest")
    vectors = partition_on_grid(
        vector_blocks.rows, "column", num_columns, "row", num_rows
    ).drop("shortest")
    pairs = (
        vectors.withColumnRenamed("block", "vectors")
        .hint("merge")
        .join(queries, ["row", "column"])
    )
    return pairs.filter(col("longest") >= col("shortest")).select(
        col("block").alias("queries"), "vectors"
    )


def _serialize_blocks(block_values: int, batches: Batches) -> Batches:
    for batch in batches:
        rows_per_block = max(
            1,
            block_values
            // max(pc.max(pc.list_value_length(batch["vector"])).as_py() or 0, 16),
        )
        for start in range(0, len(batch), rows_per_block):
            block = batch.slice(start, rows_per_block)
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, block.schema) as writer:
                writer.write_batch(block)
            serialized = stream.getvalue().to_pybytes()
            norms = block["length"]
            yield pa.record_batch(
                {"block": [serialized], "longest": norms[:1], "shortest": norms[-1:]}
            )


def _search_block_pairs(k: int, batches: Batches) -> Batches:
    for batch in batches:
        for pair in zip(batch["queries"], batch["vectors"]):
            yield _top_k_matches(
                *(pa.ipc.open_stream(block.as_py()).read_all() for block in pair), k
            )


def _top_k_matches(queries: pa.Table, vectors: pa.Table, k: int) -> pa.RecordBatch:
    sizes = [
        pc.list_value_length(table["vector"]).to_numpy().astype(np.int64)
        for table in (queries, vectors)
    ]
    num_dims = max(row_sizes.max(initial=1) for row_sizes in sizes)
    padded = []
    for table, row_sizes in zip((queries, vectors), sizes):
        values = np.zeros((len(table), num_dims), np.int64)
        values[ranges(np.zeros_like(row_sizes), row_sizes)] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        padded.append(Vectors.of(table["vec_id"].to_numpy(), values))
    matches = find_top_inner_products(
        padded[0], queries["floor"].fill_null(LOWEST).to_numpy(), padded[1], k
    )
    return pa.record_batch(list(matches), ["query_id", "vec_id", "score"])
