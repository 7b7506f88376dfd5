import random
import zlib
from collections import Counter

import pytest

from daybook.llm import queries
from daybook.llm.sharding import SlotMap, assign_shards, write_shards
from daybook.llm.stages import read_table
from daybook.warehouse import Warehouse
from tests.llm.support import (
    collect_ordered_by_id,
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_final_plan,
    create_df,
    max_partition_fraction,
    collect_sorted_rows,
)


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    return documents(spark, ["x" * int(rng.lognormvariate(4, 1)) for _ in range(6000)])


def compute_shard_skew(assigned_df, num_shards):
    loads = Counter()
    for row in assigned_df.collect():
        loads[row.shard] += len(row.text) + 1
    assert set(loads) == set(range(num_shards))
    return max(abs(load * num_shards / loads.total() - 1) for load in loads.values())


def assert_contiguous_positions(shard_positions):
    sizes = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position) for shard in sorted(sizes) for position in range(sizes[shard])
    ]


def test_resharding_minimizes_data_movement_and_preserves_earlier_versions(
    spark, warehouse, docs
):
    slot_map = SlotMap(warehouse)
    assert slot_map.rebalance(docs, 8) == 1
    initial_rows = collect_sorted_rows(assign_shards(docs, slot_map))
    assert compute_shard_skew(assign_shards(docs, slot_map), 8) < 0.01

    reopened = SlotMap(Warehouse(spark, warehouse.folder.location))
    assert reopened.rebalance(docs, 8) == 2 and reopened.moves(since=1).isEmpty()
    total_bytes = sum(row.bytes for row in reopened.read().collect())
    for num_shards, min_moved_fraction in [(9, 1 / 9), (6, 3 / 9)]:
        version = reopened.rebalance(docs, num_shards)
        assert compute_shard_skew(assign_shards(docs, reopened), num_shards) < 0.02
        assert (
            sum(row.bytes for row in reopened.moves(version - 1).collect())
            < 1.05 * min_moved_fraction * total_bytes
        )
        assigned_slots_df = reopened.read().filter(f"shard < {num_shards}")
        assert sorted(row.virtual_slot for row in assigned_slots_df.collect()) == list(
            range(4096)
        )
    assert collect_sorted_rows(assign_shards(docs, reopened, version=1)) == initial_rows


def test_positions_are_independent_of_shuffle_partition_count(
    warehouse, docs, configure
):
    slot_map = SlotMap(warehouse, slots=8)
    results = []
    slot_map.rebalance(docs, 2)
    for num_partitions in ("1", "13"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(
            collect_sorted_rows(
                assign_shards(docs, slot_map).select("shard", "position", "doc_id")
            )
        )
    assert results[0] == results[1]
    assert_contiguous_positions([row[:2] for row in results[0]])


@pytest.mark.parametrize(
    "hot_id, hot_text", [(None, None), (7, None), (7, "the same row")]
)
def test_hot_key_rows_are_distributed_across_shards_and_partitions(
    spark, warehouse, configure, hot_id, hot_text
):
    configure(CLUSTER_LIKE_CONF)
    rows = [(i, f"text {i}") for i in range(100, 4100)]
    rows += [(hot_id, hot_text or f"text {i}") for i in range(2000)]
    docs = create_df(spark, "doc_id bigint, text string", rows)
    slot_map = SlotMap(warehouse)
    slot_map.rebalance(docs, 8)
    assigned_df = assign_shards(docs.repartition(5), slot_map)
    assert (
        compute_shard_skew(assigned_df, 8) < 0.01
        and max_partition_fraction(assigned_df) < 0.2
    )
    assigned_rows = collect_sorted_rows(assigned_df)
    assert Counter(row[:2] for row in assigned_rows) == Counter(
        rows
    ) and assigned_rows == collect_sorted_rows(assign_shards(docs, slot_map))
    assert_contiguous_positions([row[-2:] for row in assigned_rows])


def test_rejects_changed_slot_count(warehouse, docs):
    SlotMap(warehouse, slots=2000).rebalance(docs.limit(0), 4)
    with pytest.raises(ValueError, match="2000"):
        SlotMap(warehouse, slots=4096)


def test_edge_case_rows_are_all_assigned_and_written(spark, warehouse, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 200_000),
        (4, "same"),
        (4, "same"),
        (None, "no id"),
        (5, "same"),
    ]
    docs = with_clashing_columns(create_df(spark, "doc_id bigint, text string", rows))
    slot_map = SlotMap(warehouse)
    slot_map.rebalance(docs, 8)
    assigned_df = assign_shards(assign_shards(docs, slot_map), slot_map)
    assert sorted(assigned_df.columns) == sorted(
        [*docs.columns, "virtual_slot", "shard", "position"]
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(collect_sorted_rows(written_df.select("doc_id", "text"))) == Counter(
        rows
    ) and preserves_clashing_columns(written_df)
    assert_contiguous_positions(
        collect_sorted_rows(written_df.select("shard", "position"))
    )


def test_query_balances_bytes_without_python_udfs(spark, sample_folder):
    result = queries.virtual_slot_shards(spark, sample_folder)
    texts = [
        text.encode()
        for text in collect_ordered_by_id(
            read_table(spark, sample_folder, "documents"), "text"
        )
    ]
    rows = sorted(result.collect())
    loads = [row[1] for row in result.groupBy("shard").sum("size").collect()]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    assert len(loads) == 8 and max(loads) < 1.02 * min(loads)
    assert "Python" not in get_final_plan(result) and "Arrow" not in get_final_plan(
        result
    )
