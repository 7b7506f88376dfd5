"""Run data quality tests declared in a TOML file against any table.

    ["raw.stock_prices"]
    unique = [["symbol", "trade_date"]]
    not_null = ["close", "volume"]

A row fails `unique` if its key columns are all non-null and another row has the same key.
"""

import tomllib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from daybook.folders import Folder
from daybook.operators.columns import all_of, union_by_name
from daybook.operators.quality import key_counts
from daybook.plans.outcome import DONE, REFUSED, Outcome, report
from daybook.warehouse import Table, Warehouse

TEST_RESULTS_TABLE = "analytics.declared_tests"


def run_declared_tests(warehouse: Warehouse, path: str) -> Outcome:
    """Run the tests declared at `path` and publish the results. The status is `REFUSED` if any test fails."""
    results = evaluate_declared_tests(
        Folder(warehouse.spark, path).read_text(""), warehouse.read
    )
    with warehouse.change() as change:
        test_count = change.replace(
            Table.shaped_like(TEST_RESULTS_TABLE, results), results
        )
    failed = sorted(warehouse.read(TEST_RESULTS_TABLE).filter(~col("passed")).collect())
    findings = [
        f"{row.test_name} {row.table_name}({row.column_names}): {row.failing_rows} rows"
        for row in failed
    ]
    return report(
        TEST_RESULTS_TABLE,
        REFUSED if failed else DONE,
        findings,
        tests=test_count,
        tests_failed=len(failed),
    )


def evaluate_declared_tests(
    config_toml: str, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one result row per test, even for empty tables. A table's `not_null` tests share a single scan."""
    results = [
        result.select(lit(table_name).alias("table_name"), "*")
        for table_name, tests in tomllib.loads(config_toml).items()
        for result in _run_table_tests(read_table(table_name), **tests)
    ]
    if not results:
        raise ValueError("the declaration lists no test")
    return union_by_name(*results).withColumn("passed", col("failing_rows") == 0)


def _run_table_tests(
    rows: DataFrame, unique: Sequence[Sequence[str]] = (), not_null: Sequence[str] = ()
) -> Iterator[DataFrame]:
    result_columns = [
        "test_name",
        "column_names",
        "rows_tested",
        "failing_rows",
        "failing_keys",
    ]
    for key in (
        [key_spec] if isinstance(key_spec, str) else key_spec for key_spec in unique
    ):
        is_duplicate = all_of(
            col("row_count") > 1, *(col(column).isNotNull() for column in key)
        )
        totals = [
            coalesce(F.sum(when(condition, col("row_count"))), lit(0))
            for condition in (lit(True), is_duplicate)
        ]
        labels = lit("unique"), lit(",".join(key))
        yield key_counts(rows, key).select(
            *labels, *totals, count_if(is_duplicate)
        ).toDF(*result_columns)
    if not_null:
        null_counts = map_from_arrays(
            lit(list(not_null)),
            array(*(count("*") - count(column) for column in not_null)),
        )
        counts = rows.agg(count("*").alias("rows"), null_counts.alias("nulls")).select(
            "rows", explode("nulls")
        )
        yield counts.select(
            lit("not_null"), "key", "rows", "value", lit(None).cast("bigint")
        ).toDF(*result_columns)
