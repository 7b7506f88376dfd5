from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybook.operators.keyed import delete_insert
from daybook.plans.outcome import DONE, REFUSED
from daybook.plans.publish import (
    validate_and_publish,
    replace_with_unique_key,
    restore_previous,
)
from daybook.scratch import LOCAL_FOLDER_VARIABLE, shared_folder, staged
from daybook.warehouse import (
    RUN_TIME,
    ConcurrentChange,
    ConstraintViolation,
    Field,
    Table,
    Warehouse,
)
from daybook.warehouse.table import partition_by_month
from daybook.warehouse.upkeep import compact, unused_folders
from daybook.warehouse.versions import VersionLog
from tests.support import fail_on_read, create_df, local_path, collect_sorted_rows

NOTES_TABLE = Table(
    "raw.notes",
    (
        Field("id", "int", required=True),
        Field("note", "string", width=3, default="new"),
        Field("load_ts", "timestamp_ntz", default=RUN_TIME),
    ),
    key=("id",),
)
DAYS_TABLE = Table(
    "raw.days",
    (Field("day", "date"), Field("value", "int")),
    key=("day",),
    partition=partition_by_month("day"),
)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
NOON = datetime(2025, 10, 1, 12)


def ids(spark, *values):
    return create_df(spark, "id int", [(value,) for value in values])


def days(spark, *rows):
    return create_df(spark, "day date, value int", rows)


def read_ids(warehouse, table=NOTES_TABLE):
    return [row[0] for row in collect_sorted_rows(warehouse.read(table).select("id"))]


def list_data_files(warehouse):
    return set(local_path(warehouse.folder).rglob("*.parquet"))


@pytest.fixture
def filled(spark, warehouse):
    with warehouse.change(NOON) as change:
        change.append(NOTES_TABLE, ids(spark, 1, 2))
        change.append(DAYS_TABLE, days(spark, (JANUARY, 1), (FEBRUARY, 2)))
    return warehouse


def test_create_preserves_existing_rows_and_creates_missing_tables_empty_with_schema(
    filled,
):
    filled.create(NOTES_TABLE, NOTES_TABLE.named("raw.other"))
    assert read_ids(filled) == [1, 2]
    assert read_ids(filled, "raw.other") == []
    assert filled.read("raw.other").dtypes == filled.read(NOTES_TABLE).dtypes


def test_columns_resolve_by_name_and_defaults_apply_only_to_missing_columns(
    spark, warehouse
):
    with warehouse.change(NOON) as change:
        change.append(NOTES_TABLE, ids(spark, 1))
        change.append(NOTES_TABLE, create_df(spark, "NOTE string, Id int", [(None, 2)]))
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [
        (1, "new", NOON),
        (2, None, NOON),
    ]
    with pytest.raises(ValueError, match="no column nope"):
        NOTES_TABLE.conform(create_df(spark, "id int, nope int", []), NOON)


@pytest.mark.parametrize("row", [(None, "ok"), (3, "four")])
def test_constraint_violation_rolls_back_transaction(spark, filled, row):
    files_before = list_data_files(filled)
    with pytest.raises(ConstraintViolation), filled.change() as change:
        change.replace(
            NOTES_TABLE, create_df(spark, "id int, note string", [(4, "ééé"), row])
        )
    assert read_ids(filled) == [1, 2]
    assert list_data_files(filled) == files_before


def test_failed_second_write_rolls_back_first_write(spark, filled):
    files_before = list_data_files(filled)
    with pytest.raises(Exception, match="made to fail"), filled.change() as change:
        change.replace(NOTES_TABLE, ids(spark, 9))
        change.mark("progress", 1)
        change.replace(DAYS_TABLE, fail_on_read(days(spark, (MARCH, 3))))
    assert (
        read_ids(filled),
        filled.read(DAYS_TABLE).count(),
        filled.mark("progress"),
    ) == ([1, 2], 2, None)
    assert list_data_files(filled) == files_before


def test_commits_are_atomic_and_reads_are_snapshot_isolated(spark, filled):
    other_reader = Warehouse(spark, filled.folder.location)
    snapshot_df = filled.read(NOTES_TABLE)
    with filled.change() as change:
        change.replace(
            NOTES_TABLE, change.read(NOTES_TABLE).select((col("id") * 10).alias("id"))
        )
        change.mark("progress", {"step": 2})
        assert read_ids(other_reader) == [1, 2]
    for reader in (other_reader, Warehouse(spark, filled.folder.location)):
        assert (read_ids(reader), reader.mark("progress")) == ([10, 20], {"step": 2})
    assert collect_sorted_rows(snapshot_df.select("id")) == [(1,), (2,)]


def test_concurrent_transactions_conflict_only_on_same_table(spark, filled):
    with filled.change() as outer_change:
        outer_change.append(NOTES_TABLE, ids(spark, 3))
        with filled.change() as inner_change:
            inner_change.reset(DAYS_TABLE)
    with pytest.raises(ConcurrentChange), filled.change() as outer_change:
        outer_change.append(NOTES_TABLE, ids(spark, 4))
        with filled.change() as inner_change:
            inner_change.append(NOTES_TABLE, ids(spark, 5))
    assert (read_ids(filled), filled.read(DAYS_TABLE).count()) == ([1, 2, 3, 5], 0)


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    folders_before = filled.folders(DAYS_TABLE)
    with filled.change() as change:
        assert (
            change.upsert(
                DAYS_TABLE, days(spark, (FEBRUARY, 20), (MARCH, 30)), delete_insert
            )
            == 2
        )
    assert collect_sorted_rows(filled.read(DAYS_TABLE)) == [
        (JANUARY, 1),
        (FEBRUARY, 20),
        (MARCH, 30),
    ]
    assert [
        partition
        for path, partition in filled.folders(DAYS_TABLE).items()
        if path in folders_before
    ] == ["2025-01"]
    assert unused_folders(filled) == [
        path for path, partition in folders_before.items() if partition == "2025-02"
    ]


def test_adopted_parquet_files_are_never_modified(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    days(spark, (JANUARY, 1), (FEBRUARY, 2)).write.parquet(str(source_dir))
    contents_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    warehouse.adopt(DAYS_TABLE, str(source_dir))
    with warehouse.change() as change:
        change.upsert(DAYS_TABLE, days(spark, (FEBRUARY, 20)), delete_insert)
    warehouse.adopt(DAYS_TABLE, str(source_dir))
    assert collect_sorted_rows(warehouse.read(DAYS_TABLE)) == [
        (JANUARY, 1),
        (FEBRUARY, 20),
    ]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents_before


def test_schema_evolution_allows_adding_but_not_altering_columns(spark, filled):
    with filled.change() as change:
        change.append(
            NOTES_TABLE.with_fields(Field("extra", "int", default=7)), ids(spark, 3)
        )
    assert collect_sorted_rows(filled.sql("SELECT id, extra FROM raw.notes")) == [
        (1, None),
        (2, None),
        (3, 7),
    ]
    with pytest.raises(ValueError, match="other columns"), filled.change() as change:
        change.append(Table(NOTES_TABLE.name, (Field("id", "string"),)), ids(spark, 4))


def test_compaction_merges_folders_and_preserves_rows(spark, filled):
    with filled.change() as change:
        change.append(NOTES_TABLE, ids(spark, 2))
        change.append(DAYS_TABLE, days(spark, (FEBRUARY, 3)))
    rows_before = {
        table: collect_sorted_rows(filled.read(table)) for table in filled.tables()
    }
    assert [
        compact(filled, table.name, most_folders=1)
        for table in (NOTES_TABLE, DAYS_TABLE, DAYS_TABLE)
    ] == [3, 2, 0]
    assert {
        table: collect_sorted_rows(filled.read(table)) for table in filled.tables()
    } == rows_before
    assert (len(filled.folders(NOTES_TABLE)), len(filled.folders(DAYS_TABLE))) == (1, 2)


def test_staged_table_is_cleaned_up_on_error(spark, scratch):
    with pytest.raises(KeyError), staged(ids(spark, 1, 2), top=F.max("id")) as table:
        assert (table.count, table.metrics, bool(scratch())) == (2, {"top": 2}, True)
        raise KeyError
    with pytest.raises(Exception, match="made to fail"), staged(
        fail_on_read(ids(spark, 1))
    ):
        pass
    assert scratch() == []


def test_shared_folder_is_required_outside_local_mode(tmp_path, monkeypatch):
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, str(tmp_path))
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
    mock_spark.sparkContext.master = "local[2]"
    assert shared_folder(mock_spark) == str(tmp_path)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def publish(warehouse, rows, **checks):
    return validate_and_publish(
        warehouse,
        "analytics",
        "pairs",
        create_df(warehouse.spark, "id int, n int", rows),
        **checks,
    )


@pytest.mark.parametrize(
    ("rows", "checks", "findings"),
    [
        ([(1, 1), (None, 1)], {"primary_key": ["id"]}, []),
        ([(None, 1), (None, 2)], {"primary_key": ["id"]}, ["id=None occurs 2 times"]),
        (
            [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)],
            {"primary_key": ["id"]},
            ["id=2 occurs 3 times"],
        ),
        ([(1, 1), (1, 2)], {"distinct_on": ["id", "n"]}, []),
        (
            [(1, 1), (2, 1)],
            {"primary_key": ["id"], "distinct_on": ["n"]},
            ["n=1 occurs 2 times"],
        ),
        ([], {}, ["the build is empty"]),
        ([], {"allow_empty": True}, []),
    ],
)
def test_build_is_published_only_if_validation_passes(
    warehouse, rows, checks, findings
):
    publish(warehouse, [(7, 7)])
    outcome = publish(warehouse, rows, **checks)
    assert (outcome.status, outcome.findings) == (
        REFUSED if findings else DONE,
        findings,
    )
    old_build_table, new_build_table = (
        ("pairs", "pairs_staging") if findings else ("pairs_staging", "pairs")
    )
    assert collect_sorted_rows(warehouse.read(f"analytics.{old_build_table}")) == [
        (7, 7)
    ]
    assert warehouse.read(f"analytics.{new_build_table}").count() == len(rows)


def test_interrupt_before_swap_leaves_live_table_unchanged(warehouse, monkeypatch):
    publish(warehouse, [(7, 7)])
    monkeypatch.setattr(
        "daybook.plans.publish.describe_repeats", Mock(side_effect=KeyboardInterrupt)
    )
    with pytest.raises(KeyboardInterrupt):
        publish(warehouse, [(8, 8)], primary_key=["id"])
    assert collect_sorted_rows(warehouse.read("analytics.pairs")) == [(7, 7)]


def test_previous_version_can_be_restored_but_rejected_build_cannot(warehouse):
    publish(warehouse, [(7, 7)])
    publish(warehouse, [(8, 8)])
    assert restore_previous(warehouse, "analytics", "pairs").status == DONE
    publish(warehouse, [(9, 9), (9, 9)], primary_key=["id"])
    assert restore_previous(warehouse, "analytics", "pairs").status == REFUSED
    assert collect_sorted_rows(warehouse.read("analytics.pairs")) == [(7, 7)]


def test_duplicate_key_rolls_back_transaction(spark, filled):
    with pytest.raises(
        ConstraintViolation, match="id=3 occurs 2 times"
    ), filled.change() as change:
        change.reset(DAYS_TABLE)
        replace_with_unique_key(change, NOTES_TABLE, ids(spark, 3, 3))
    assert (read_ids(filled), filled.read(DAYS_TABLE).count()) == ([1, 2], 2)


def test_view_is_not_materialized_and_reflects_base_table_changes(spark, filled):
    files_before = list_data_files(filled)
    with filled.change() as change:
        change.define_view("model.doubled", "SELECT 2 * id AS id FROM raw.notes")
    assert list_data_files(filled) == files_before
    with filled.change() as change:
        change.append(NOTES_TABLE, ids(spark, 3))
    assert collect_sorted_rows(
        Warehouse(spark, filled.folder.location).sql(
            "FROM model.doubled SELECT sum(id)"
        )
    ) == [(12,)]


def test_new_reader_finds_latest_version_after_each_commit(spark, warehouse):
    for version in range(1, 20):
        with warehouse.change() as change:
            change.mark("number", version)
        assert Warehouse(spark, warehouse.folder.location).mark("number") == version


def test_commit_retries_with_next_version_on_version_conflict(
    spark, filled, monkeypatch
):
    original_add = VersionLog.add

    def add_after_concurrent_commit(version_log, state):
        monkeypatch.setattr(VersionLog, "add", original_add)
        with Warehouse(spark, filled.folder.location).change() as concurrent_change:
            concurrent_change.mark("rival", True)
        return original_add(version_log, state)

    monkeypatch.setattr(VersionLog, "add", add_after_concurrent_commit)
    with filled.change() as change:
        change.append(NOTES_TABLE, ids(spark, 3))
    assert (read_ids(filled), filled.mark("rival")) == ([1, 2, 3], True)


def test_sql_is_passed_to_spark_verbatim_and_is_read_only(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a, place"))
    with warehouse.change() as change:
        for note_id in (1, 2):
            change.append(NOTES_TABLE, ids(spark, note_id))
        change.create(DAYS_TABLE)
    query = """SELECT id, get_json_object('{"a": 1}', '$.a') FROM RAW.NOTES WHERE note RLIKE '^[a-z]{3}$'"""
    assert collect_sorted_rows(warehouse.sql(query)) == [(1, "1"), (2, "1")]
    assert warehouse.sql("TABLE raw.days").dtypes == warehouse.read(DAYS_TABLE).dtypes
    with pytest.raises(AnalysisException):
        warehouse.sql("INSERT OVERWRITE raw.notes SELECT 3, 'x', NULL")
    with pytest.raises(AnalysisException, match="cannot be found"):
        Warehouse(spark, str(tmp_path / "another")).sql(query)
    assert read_ids(warehouse) == [1, 2]
