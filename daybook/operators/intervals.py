"""Point-in-time lookups in a history whose versions may overlap, without a many-to-many join per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    length,
    lit,
    struct,
    when,
)

from daybook.functions.times import to_epoch_micros
from daybook.operators.columns import not_null, union_by_name
from daybook.operators.ordered import with_running_aggregates
from daybook.operators.quality import key_counts
from daybook.operators.skew import (
    HotKeys,
    broadcast_if_small,
    detect_hot_keys,
    lookup_join,
)
from daybook.scratch import materialize, stage

# Keys with more versions than this use a sweep line instead of collecting their versions into an array.
MAX_ARRAY_VERSIONS = 64

# Timestamps are mapped to integers between 0 and MAX_TIME_POSITION.
EPOCH_OFFSET = 2**61
MAX_TIME_POSITION = 2**62


def lookup_as_of(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    ts_col: str,
    value_cols: Sequence[str],
    max_array_versions: int = MAX_ARRAY_VERSIONS,
) -> DataFrame:
    """Look up the versions valid at each distinct (`key`, `ts_col`) in `probes`.

    `matches` is the number of valid versions. `value_cols` and `valid_from` come from the one that
    started last, with ties broken by the greatest values, and are null if there is no match.
    """
    start = col("valid_from")
    end = col("valid_to")
    hot, probes = detect_hot_keys(probes, [key]), probes.select(key, ts_col).distinct()
    versions = history.filter(
        start.isNotNull() & (end.isNull() | (end > start))
    ).select(key, struct(start, *value_cols).alias("version"), end)
    large_keys = stage(
        key_counts(versions, [key])
        .filter(col("row_count") > max_array_versions)
        .select(key)
    )
    if large_keys.count:
        keys = broadcast_if_small(large_keys.rows, large_keys.count)
        small, large = (
            [df.join(keys, key, how) for df in (probes, versions)]
            for how in ("left_anti", "left_semi")
        )
        result = union_by_name(
            _search_arrays(*small, key, ts_col, hot),
            _search_sweep_line(*large, key, ts_col, hot),
        )
    else:
        large_keys.folder.remove()
        result = _search_arrays(probes, versions, key, ts_col, hot)
    return result.select(
        key,
        ts_col,
        "matches",
        *(f"version.{name}" for name in (*value_cols, "valid_from")),
    )


def _search_arrays(
    probes: DataFrame, versions: DataFrame, key: str, ts_col: str, hot: HotKeys
) -> DataFrame:
    spans = versions.groupBy(key).agg(collect_list(_version_span()).alias("spans"))
    with_spans = lookup_join(probes, spans, [key], "left", hot)
    matching = with_spans.withColumn(
        "spans", F.filter("spans", lambda span: _is_valid_at(span, col(ts_col)))
    )
    match_count = coalesce(array_size("spans"), lit(0)).cast("bigint")
    return matching.select(
        key,
        ts_col,
        match_count.alias("matches"),
        array_max("spans")["version"].alias("version"),
    )


def _search_sweep_line(
    probes: DataFrame, versions: DataFrame, key: str, ts_col: str, hot: HotKeys
) -> DataFrame:
    """Match probes with a sweep line that tracks the number of valid versions and the latest version.

    Falls back to the interval tree for probes where the latest version has ended but an older,
    overlapping one is still valid.
    """
    boundaries = union_by_name(
        versions.select(
            key,
            col("version.valid_from").alias(ts_col),
            lit(1).alias("matches"),
            _version_span().alias("newest"),
        ),
        not_null(versions, "valid_to").select(
            key, col("valid_to").alias(ts_col), lit(-1).alias("matches")
        ),
    )
    deltas = boundaries.groupBy(key, ts_col).agg(
        F.sum("matches").alias("matches"), F.max("newest").alias("newest")
    )
    running = _running_aggregates_at_probes(
        probes.withColumn("matches", lit(0)),
        deltas,
        [key],
        ts_col,
        ["matches"],
        "newest",
    )

    version = when(
        _is_valid_at(col("newest"), col(ts_col)), col("newest.version")
    ).alias("version")
    is_unresolved = (col("matches") > 0) & col("version").isNull()
    staged = stage(
        running.select(key, ts_col, "matches", version), hidden=count_if(is_unresolved)
    )
    if not staged.metrics["hidden"]:
        return staged.rows
    unresolved = staged.rows.filter(is_unresolved).drop("version")
    return union_by_name(
        staged.rows.filter(~is_unresolved),
        _search_interval_tree(unresolved, versions, key, ts_col, hot),
    )


def _search_interval_tree(
    probes: DataFrame, versions: DataFrame, key: str, ts_col: str, hot: HotKeys
) -> DataFrame:
    """Add the latest valid `version` to each probe, using running maxima over a centred interval tree.

    The time axis is recursively bisected into cells of 2**level microseconds. A version is assigned to
    the smallest cell that contains it, so it covers that cell's midpoint. In a scan from either end of
    the cell to its midpoint, versions therefore only become valid and never expire. A probe checks one
    cell on each level that its key uses, of which there are at most 63.
    """
    first = _time_position(col("version.valid_from"))
    last = coalesce(_time_position(col("valid_to")), lit(MAX_TIME_POSITION)) - 1
    with_level = versions.withColumn(
        "level", when(first == last, 0).otherwise(length(F.bin(first.bitwiseXOR(last))))
    )
    endpoints = with_level.withColumn("instant", explode(array(first, last)))
    entries = endpoints.groupBy(key, "level", *_cell_coordinates(col("instant"))).agg(
        F.max("version").alias("version")
    )

    probe_levels = lookup_join(
        probes, with_level.select(key, "level").distinct(), [key], hot=hot
    )
    probe_cells = probe_levels.select(
        "*", *_cell_coordinates(_time_position(col(ts_col)))
    )
    candidates = _running_aggregates_at_probes(
        probe_cells, entries, [key, "level", "half"], "distance", [], "version"
    )
    return candidates.groupBy(*probes.columns).agg(F.max("version").alias("version"))


def _running_aggregates_at_probes(
    probes: DataFrame,
    events: DataFrame,
    key: list[str],
    order: str,
    sums: list[str],
    max_col: str,
) -> DataFrame:
    """Return each probe with running aggregates of its key's events, up to and including its position."""
    combined = union_by_name(
        events.withColumn("is_probe", lit(False)),
        probes.withColumn("is_probe", lit(True)),
    )
    return with_running_aggregates(
        materialize(combined), key, [order, "is_probe"], sums, [max_col]
    ).filter("is_probe")


def _version_span() -> Column:
    return struct("version", "valid_to")


def _is_valid_at(span: Column, timestamp: Column) -> Column:
    return (span["version"]["valid_from"] <= timestamp) & (
        span["valid_to"].isNull() | (span["valid_to"] > timestamp)
    )


def _time_position(timestamp: Column) -> Column:
    return to_epoch_micros(timestamp) + EPOCH_OFFSET


def _cell_coordinates(position: Column) -> list[Column]:
    """Return the half cell containing a time position, and a sort key that increases toward the cell's midpoint."""
    half = call_function("shiftright", position, greatest(col("level") - 1, lit(0)))
    return [
        half.alias("half"),
        when(half % 2 == 0, position).otherwise(-position).alias("distance"),
    ]
