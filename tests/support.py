"""Test helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.folders import Folder
from daybook.operators.skew import HOT_KEY_ROWS_SETTING
from daybook.sources.inputs import SCHEMAS

# Force small datasets to use the query plans of large, skewed ones, in a time zone with daylight saving time.
CLUSTER_LIKE_CONF = {
    HOT_KEY_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "America/New_York",
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an input dataset."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_inputs(folder: Path, **datasets: Iterable[Sequence]) -> str:
    """Write the input datasets to `folder` as Parquet. Omitted datasets are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, datasets.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def local_path(folder: Folder) -> Path:
    return Path(folder.location.removeprefix("file:"))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the input datasets as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, comparing float columns last so rounding errors rarely affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]

    def sort_key(row: tuple) -> list:
        values = sorted(zip(is_float, row), key=lambda pair: pair[0])
        return [
            (0, 0) if value is None else (1, 0) if value != value else (2, value)
            for _, value in values
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail as soon as a row is read."""
    return df.where(assert_true(rand() < 0, "made to fail").isNull())


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. All columns are read so Spark cannot eliminate joins."""
    sizes = Counter(
        df.select(spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def count_started_tasks(spark: SparkSession) -> int:
    """Return the number of tasks the Spark session has started."""
    return (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: TaskContext.get().taskAttemptId())
        .first()
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
