"""SQL definition of the session summary view.

A view cannot sample its tables before planning, so the query detects hot keys by counting session ids.
Other keys use a regular join. A hot key's distinct rows and their duplicate counts are salted along one
axis of a 2D grid and replicated along the other, so that each grid cell can be joined independently.
"""

import math

from pyspark.sql import SparkSession

from daybook.operators.skew import hot_key_threshold, shuffle_partitions
from daybook.warehouse.catalog import quote_table_name


def build_summary_view(
    spark: SparkSession, channels_table: str, timestamps_table: str
) -> str:
    """Build SQL that inner joins the two tables on `sessionid`, returning one row per matching pair."""
    num_partitions = shuffle_partitions(spark)
    grid_size = math.isqrt(8 * num_partitions)

    def build_salted_sql(
        model: str, columns: str, salt_axis: str, replica_axis: str
    ) -> str:
        return f"""
            SELECT /*+ REPARTITION({num_partitions}, sessionid, grid_row, grid_column) */ {columns}, {replica_axis},
                pmod(hash({columns}) + hand, {grid_size}) AS {salt_axis}, (copies - hand + {grid_size - 1}) DIV {grid_size} AS {salt_axis}_copies
            FROM (SELECT {columns}, count(*) AS copies FROM {model} SEMI JOIN crowded USING (sessionid) GROUP BY ALL)
            LATERAL VIEW explode(sequence(0, least(copies, {grid_size}) - 1)) AS hand
            LATERAL VIEW explode(sequence(0L, {grid_size - 1})) AS {replica_axis}"""

    return f"""
        WITH channel_model AS (SELECT userid, sessionid, channel FROM {quote_table_name(channels_table)} WHERE sessionid IS NOT NULL),
        timestamp_model AS (SELECT sessionid, ts FROM {quote_table_name(timestamps_table)} WHERE sessionid IS NOT NULL),
        crowded AS (
            SELECT sessionid
            FROM (
                SELECT sessionid, true AS who FROM channel_model
                UNION ALL SELECT sessionid, false FROM timestamp_model)
            GROUP BY sessionid
            HAVING greatest(count_if(who), 1D) * greatest(count_if(NOT who), 1D) > {hot_key_threshold(spark)}),
        crowded_channels AS ({build_salted_sql("channel_model", "userid, sessionid, channel", "grid_row", "grid_column")}),
        crowded_timestamps AS ({build_salted_sql("timestamp_model", "sessionid, ts", "grid_column", "grid_row")})

        SELECT userid, sessionid, channel, ts
        FROM (SELECT * FROM channel_model ANTI JOIN crowded USING (sessionid))
        JOIN (SELECT * FROM timestamp_model ANTI JOIN crowded USING (sessionid)) USING (sessionid)
        UNION ALL
        SELECT userid, sessionid, channel, ts
        FROM crowded_channels JOIN crowded_timestamps USING (sessionid, grid_row, grid_column)
        LATERAL VIEW explode(sequence(1, grid_row_copies)) AS channel_copy
        LATERAL VIEW explode(sequence(1, grid_column_copies)) AS timestamp_copy"""
