"""Register a warehouse's committed tables and views in the Spark catalog so SQL can reference them by name.

Each table is exposed as a view over external tables that point to its directories, so SQL can read it but
cannot modify its files. A Spark application can have only one warehouse registered at a time.
"""

import hashlib
import json
import logging
import re
import threading
from collections import defaultdict
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from daybook.functions.text import sql_literal
from daybook.session import defaults
from daybook.warehouse.table import quoted
from daybook.warehouse.versions import State

log = logging.getLogger(__name__)

FILES_SCHEMA = "daybook_files"
LOCATION = re.compile(r"([^:]+:(?://[^/]*)?)/(.*)", re.DOTALL)
# Without this, Spark looks for file sink metadata under each glob and logs a verbose warning when it finds none.
IGNORE_SINK_METADATA_SETTINGS = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}

_lock = threading.Lock()
# Application id -> registered view name -> definition.
_registered_views: dict[str, dict[str, Any]] = defaultdict(dict)


def run_sql(spark: SparkSession, state: State, query: str) -> DataFrame:
    """Sync the Spark catalog with `state`, then run `query` unmodified."""
    definitions = state["tables"] | state["views"]
    with _lock, defaults(spark, IGNORE_SINK_METADATA_SETTINGS):
        registered = _registered_views[spark.sparkContext.applicationId]
        for name in [
            name for name in registered if registered[name] != definitions.get(name)
        ]:
            _unregister_view(spark, name, registered.pop(name))
        missing = [name for name in definitions if name not in registered]
        for schema in (
            {FILES_SCHEMA, *(name.partition(".")[0] for name in missing)}
            if missing
            else ()
        ):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
        for name in missing:
            _register_view(spark, name, definitions[name])
            registered[name] = definitions[name]
        return spark.sql(query)


def quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".", 1)))


def _register_view(spark: SparkSession, name: str, definition: Any) -> None:
    if isinstance(definition, str):
        try:
            spark.sql(
                f"CREATE OR REPLACE VIEW {quote_table_name(name)} WITH SCHEMA EVOLUTION AS {definition}"
            )
        except AnalysisException as error:
            log.warning(
                "the view %s no longer fits its tables: %s", name, error.getCondition()
            )
        return
    columns = [
        (quoted(column), dtype) for column, dtype in definition["columns"].items()
    ]
    schema = ", ".join(f"{column} {dtype}" for column, dtype in columns)
    external_tables = _get_external_tables(name, definition)
    for table, path_glob in external_tables.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet LOCATION {sql_literal(path_glob)}"
        )
    empty_sql = (
        "SELECT "
        + ", ".join(f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in columns)
        + " LIMIT 0"
    )
    view_sql = (
        " UNION ALL ".join(f"TABLE {table}" for table in external_tables) or empty_sql
    )
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table_name(name)} AS {view_sql}")


def _unregister_view(spark: SparkSession, name: str, definition: Any) -> None:
    """Drop the view and its external tables. The data files are not deleted."""
    spark.sql(f"DROP VIEW IF EXISTS {quote_table_name(name)}")
    for table in (
        () if isinstance(definition, str) else _get_external_tables(name, definition)
    ):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _get_external_tables(name: str, definition: dict[str, Any]) -> dict[str, str]:
    """Map external table names to globs matching the table's directories, with one entry per file system."""
    paths_by_filesystem = defaultdict(list)
    for folder in definition["folders"]:
        filesystem, path = LOCATION.fullmatch(folder).groups()
        paths_by_filesystem[filesystem].append(re.sub(r"([][{}*?,\\])", r"\\\1", path))
    digest = hashlib.sha256(json.dumps([name, definition]).encode()).hexdigest()[:32]
    return {
        f"{FILES_SCHEMA}.files_{digest}_{index}": f"{filesystem}/{{{','.join(paths)}}}"
        for index, (filesystem, paths) in enumerate(paths_by_filesystem.items())
    }
