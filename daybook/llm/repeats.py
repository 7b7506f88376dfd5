"""Removing every passage that occurs more than once in a corpus.

One suffix array of the whole corpus would need as many rounds as its longest document has bytes, each over
all the data. So the work is first split into independent collections of short strings, losing no match:

1. A window's anchor is the smallest hash of the shorter strings inside it, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a piece. Only numbers are shuffled to find the
   anchors that occur more than once; a piece with any other anchor repeats nowhere.
2. Equal pieces are reduced to one and a count, which makes a group of copies as cheap as its original. Such
   a piece is repeated throughout, and is indexed only if a piece without copies needs comparing with it.
3. The distinct pieces of an anchor go into the same collection, whose transform and common prefixes are
   built column by column (`collection_bwt`). Between passes, the partial transforms are written to files
   in the shared folder and read back in sequence, so a lost executor costs at most one pass of its task.
4. An anchor with too many distinct pieces for one collection, as at the edge of a passage that a third of
   all documents quote, has its pieces cut again by longer anchors. The longest is the window itself, and
   has only one distinct piece.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from daybook.llm.arrays import runs, hash_slices
from daybook.llm.collection_bwt import CollectionBwt
from daybook.llm.frames import chunks, once, unused_column_name, sanitise_text
from daybook.operators.columns import union_by_name
from daybook.operators.skew import lookup_join, repartition_evenly
from daybook.operators.workers import map_batches
from daybook.scratch import materialize, stage, stage_result, staged

# Texts and pieces are each keyed by two 64-bit hashes. A piece's key becomes a text key when it is split again.
TEXT_KEY = ["text_high", "text_low"]
PIECE_KEY = ["anchor", "digest"]

PIECE_SCHEMA = "text_high bigint, text_low bigint, copies bigint, start int, length int, anchor bigint, digest bigint"
COLLECTION_SCHEMA = "anchors array<bigint>, digests array<bigint>, transform binary"
PIECE_RUN_SCHEMA = "anchor bigint, digest bigint, low int, high int"
LABEL_BYTES = 4
WINDOWS_AT_ONCE = 2**18

Batches = Iterator[pa.RecordBatch]


class AnchorLevel(NamedTuple):
    """Results for one anchor size: occurrences of shared-anchor pieces, duplicated pieces, and pieces to index."""

    occurrences: DataFrame
    copied: DataFrame
    to_index: DataFrame


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    collection_size: int = 256,
    rounds_per_pass: int = 96,
) -> DataFrame:
    """Remove from `docs` (doc_id, text) every byte covered by a duplicate substring of at least `min_bytes`.

    All occurrences are removed, including those within one document. Adds `repeats`, the maximal removed runs
    as (start, end) UTF-8 byte offsets, and `kept`, the remaining bytes. A run may end mid-character, so decode
    `kept` with `make_valid_utf8`. Duplicate rows count as separate occurrences. Ids may be null or non-unique.
    """
    if not 1 <= min_bytes <= 10_000 or min(collection_size, rounds_per_pass) < 1:
        raise ValueError(
            "min_bytes must be from 1 to 10,000, and the other sizes positive"
        )
    content = sanitise_text(col("text")).cast("binary")
    text_key = struct(
        xxhash64("doc_id").alias(TEXT_KEY[0]), xxhash64(content).alias(TEXT_KEY[1])
    )
    texts = docs.select(
        *(text_key[field].alias(field) for field in TEXT_KEY), content.alias("content")
    )
    repeats = stage_result(
        partial(
            _find_repeats_by_text, texts, min_bytes, collection_size, rounds_per_pass
        )
    )

    key_col = unused_column_name(docs, "key")
    runs_col = unused_column_name(docs, "runs")
    annotated = docs.withColumn(key_col, text_key).join(
        repeats.rows.toDF(key_col, runs_col), key_col, "left"
    )
    annotated = annotated.withColumn("repeats", coalesce(runs_col, array())).drop(
        key_col, runs_col
    )
    return annotated.withColumn("kept", _remove_runs(content, col("repeats")))


def _find_repeats_by_text(
    texts: DataFrame, window: int, collection_size: int, rounds_per_pass: int
) -> DataFrame:
    """Return the key and maximal repeated runs of each text that contains a duplicate substring."""
    anchor_sizes = sorted({max(1, window // 3), window - window // 12, window})
    levels = list(
        _build_anchor_levels(
            texts.withColumn("copies", lit(1).cast("bigint")),
            window,
            anchor_sizes,
            collection_size,
        )
    )
    to_index = union_by_name(*(level.to_index for level in levels))
    text_runs = _locate_repeats(
        _search_collections(
            to_index, window, anchor_sizes[0], collection_size, rounds_per_pass
        ),
        levels,
    )
    run = struct(col("low").alias("start"), col("high").alias("end"))
    by_text = text_runs.groupBy(*TEXT_KEY).agg(
        sort_array(collect_set(run)).alias("runs")
    )
    return by_text.select(
        struct(*TEXT_KEY).alias("name"), _merge_runs(col("runs")).alias("runs")
    )


def _build_anchor_levels(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], collection_size: int
) -> Iterator[AnchorLevel]:
    for anchor_size in anchor_sizes:
        with staged(
            map_batches(
                texts, partial(_split_into_pieces, window, anchor_size), PIECE_SCHEMA
            )
        ) as pieces:
            anchor_counts = pieces.rows.groupBy("anchor").agg(
                F.sum("copies").alias("total")
            )
            shared_anchors = materialize(
                anchor_counts.filter(col("total") > 1).select("anchor")
            )
            occurrences = materialize(
                lookup_join(pieces.rows, shared_anchors, ["anchor"])
            )

        # `first` takes all four values from the same row. Any occurrence works, since their bytes are identical.
        location_aggs = [
            F.first(column).alias(column) for column in (*TEXT_KEY, "start", "length")
        ]
        deduped = materialize(
            occurrences.groupBy(*PIECE_KEY).agg(
                F.sum("copies").alias("copies"), *location_aggs
            )
        )
        is_oversized = (count("*") > collection_size) & lit(anchor_size < window)
        anchor_stats = deduped.groupBy("anchor").agg(
            is_oversized.alias("crowded"), F.min("copies").alias("fewest")
        )
        candidates = lookup_join(
            deduped, materialize(anchor_stats.filter(col("fewest") == 1)), ["anchor"]
        )
        extracted = stage(_with_content(candidates, texts), crowded=count_if("crowded"))

        duplicates = deduped.filter(col("copies") > 1).select(
            *PIECE_KEY, lit(0).alias("low"), col("length").alias("high")
        )
        yield AnchorLevel(
            occurrences, duplicates, extracted.rows.filter(~col("crowded"))
        )
        if not extracted.metrics["crowded"]:
            return
        texts = (
            extracted.rows.filter("crowded")
            .select(*PIECE_KEY, "content", "copies")
            .toDF(*TEXT_KEY, "content", "copies")
        )


def _with_content(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each piece's bytes from its source text, joining each text once regardless of its piece count."""
    output_cols = [*PIECE_KEY, "copies", "crowded"]
    by_text = pieces.groupBy(*TEXT_KEY).agg(
        collect_list(struct(*output_cols, "start", "length")).alias("pieces")
    )

    def extract_pieces(content: Column) -> Column:
        def with_bytes(piece: Column) -> Column:
            piece_bytes = substring(content, piece["start"] + 1, piece["length"])
            return struct(
                *(piece[column].alias(column) for column in output_cols),
                piece_bytes.alias("content"),
            )

        return transform("pieces", with_bytes)

    return (
        texts.join(by_text, TEXT_KEY)
        .select(inline(once(col("content"), extract_pieces)))
        .distinct()
    )


def _search_collections(
    pieces: DataFrame, window: int, anchor_size: int, size: int, rounds_per_pass: int
) -> DataFrame:
    """Find the runs that each piece shares with another piece of the same anchor, as `PIECE_RUN_SCHEMA` rows."""
    # A collection needs one round per byte of its longest piece, so group anchors with similar piece lengths.
    max_length = (
        F.max(length("content")).over(Window.partitionBy("anchor")).alias("longest")
    )
    by_anchor = repartition_evenly(pieces, "anchor").select(
        *PIECE_KEY, "content", max_length
    )
    sorted_pieces = by_anchor.sortWithinPartitions("longest", "anchor").drop("longest")
    collections = map_batches(
        sorted_pieces, partial(_init_collections, anchor_size, size), COLLECTION_SCHEMA
    )
    prev_checkpoint = None
    margin = window - anchor_size
    for _ in range((2 * margin + LABEL_BYTES - 1) // rounds_per_pass):
        checkpoint = stage(
            map_batches(
                collections, partial(_advance_bwt, rounds_per_pass), COLLECTION_SCHEMA
            )
        )
        if prev_checkpoint:
            prev_checkpoint.folder.remove()
        collections = checkpoint.rows
        prev_checkpoint = checkpoint
    piece_runs = materialize(
        map_batches(
            collections,
            partial(_extract_repeated_runs, window, margin + LABEL_BYTES),
            PIECE_RUN_SCHEMA,
        )
    )
    if prev_checkpoint:
        prev_checkpoint.folder.remove()
    return piece_runs


def _locate_repeats(piece_runs: DataFrame, levels: Sequence[AnchorLevel]) -> DataFrame:
    """Map duplicated pieces, and the repeated runs within other pieces, to offsets in the first level's texts."""
    level, *deeper_levels = levels
    inner_runs = (
        piece_runs.union(_locate_repeats(piece_runs, deeper_levels))
        if deeper_levels
        else piece_runs
    )
    by_piece = materialize(
        inner_runs.join(level.copied, PIECE_KEY, "left_anti").unionByName(level.copied)
    )
    joined = lookup_join(level.occurrences, by_piece, PIECE_KEY)
    return joined.select(
        *TEXT_KEY,
        *((col("start") + col(bound)).alias(bound) for bound in ("low", "high")),
    )


def _merge_runs(sorted_runs: Column) -> Column:
    """Merge adjacent or overlapping runs. They cover different windows, so sorting by start also sorts by end."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_runs = F.filter(
        sorted_runs, lambda run, index: has_gap(get(sorted_runs, index - 1), run)
    )
    last_runs = F.filter(
        sorted_runs, lambda run, index: has_gap(run, get(sorted_runs, index + 1))
    )
    return zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _remove_runs(content: Column, repeats: Column) -> Column:
    starts = array_prepend(repeats["end"], 0)
    ends = array_append(repeats["start"], length(content))

    def extract_gaps(text: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )

    # Casting preserves the bytes, and only strings can be concatenated in linear time.
    return array_join(once(content, extract_gaps), "").cast("binary")


def _split_into_pieces(window: int, anchor_size: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunks(batch["content"]):
            texts = batch[chunk]
            contents = texts["content"].to_pylist()
            for offset in range(
                0, max(map(len, contents)) - window + 1, WINDOWS_AT_ONCE
            ):
                segments = [
                    content[offset : offset + WINDOWS_AT_ONCE + window - 1]
                    for content in contents
                ]
                text_ids, columns = _pieces(segments, window, anchor_size)
                columns["start"] += offset
                yield pa.record_batch(
                    {name: texts[name].take(text_ids) for name in (*TEXT_KEY, "copies")}
                    | columns
                )


def _hash_anchors(content: bytes, size: int) -> np.ndarray:
    return hash_slices(
        np.frombuffer(content, np.uint8),
        slice(len(content) - size + 1),
        slice(size, None),
    )


def _pieces(
    contents: list[bytes], window: int, anchor_size: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    buffer = b"".join(contents)
    text_offsets = np.cumsum([0, *map(len, contents)])
    hashes = _hash_anchors(buffer, anchor_size)
    anchors, width = hashes, 1
    while step := min(width, window - anchor_size + 1 - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    # Split wherever the leftmost minimum hash changes position, so that no piece contains the same window twice.
    anchor_changes = (
        np.flatnonzero(
            (anchors[1:] != anchors[:-1]) | (hashes[: len(anchors) - 1] == anchors[:-1])
        )
        + 1
    )
    bounds = np.union1d(anchor_changes, text_offsets)
    text_ids = np.searchsorted(text_offsets, bounds[:-1], side="right") - 1
    starts, ends = bounds[:-1], np.minimum(
        bounds[1:] + window - 1, text_offsets[text_ids + 1]
    )
    text_ids, starts, ends = (
        values[ends - starts >= window] for values in (text_ids, starts, ends)
    )
    digests = [
        xxhash.xxh3_64_intdigest(buffer[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return text_ids, {
        "start": (starts - text_offsets[text_ids]).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
    }


def _init_collections(anchor_size: int, size: int, batches: Batches) -> Batches:
    """Build collections of fewer than `2 * size` pieces, keeping each anchor's pieces together."""

    def build_collection(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        anchors, digests, contents = zip(*pieces)
        bwt_bytes = CollectionBwt.begin(
            _replace_anchors_with_labels(contents, anchor_size)
        ).to_bytes()
        return pa.record_batch(
            {"anchors": [anchors], "digests": [digests], "transform": [bwt_bytes]}
        )

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    pending = []
    for _, pieces in groupby(rows, itemgetter(0)):
        pending += pieces
        if len(pending) >= size:
            yield build_collection(pending)
            pending = []
    if pending:
        yield build_collection(pending)


def _replace_anchors_with_labels(
    pieces: Sequence[bytes], anchor_size: int
) -> list[bytes]:
    """Replace each piece's anchor, which all of its windows contain, with a short label to save BWT rounds.

    Labels start with a byte that never occurs in UTF-8, so the substitution preserves window equality.
    """
    hashes = _hash_anchors(b"".join(pieces), anchor_size)
    label_ids = {}
    shortened = []
    for piece, start in zip(pieces, accumulate(map(len, pieces), initial=0)):
        anchor_start = hashes[start : start + len(piece) - anchor_size + 1].argmin()
        label_id = label_ids.setdefault(
            piece[anchor_start : anchor_start + anchor_size], len(label_ids)
        )
        label = bytes([0xFE, label_id >> 14, label_id >> 7 & 0x7F, label_id & 0x7F])
        shortened.append(
            piece[:anchor_start] + label + piece[anchor_start + anchor_size :]
        )
    return shortened


def _advance_bwt(rounds: int, batches: Batches) -> Batches:
    for row, bwt in _deserialise_collections(batches):
        yield row.set_column(2, "transform", pa.array([bwt.advance(rounds).to_bytes()]))


def _extract_repeated_runs(
    window: int, abridged_window: int, batches: Batches
) -> Batches:
    for row, bwt in _deserialise_collections(batches):
        is_repeated = bwt.advance().repeated(abridged_window)
        run_starts, run_ends = runs(is_repeated.ravel())
        piece_indices, starts = np.divmod(run_starts, is_repeated.shape[1])
        piece_keys = {
            name: row[f"{name}s"].flatten().take(piece_indices) for name in PIECE_KEY
        }
        ends = starts + run_ends - run_starts - 1 + window
        yield pa.record_batch(
            piece_keys | {"low": starts.astype(np.int32), "high": ends.astype(np.int32)}
        )


def _deserialise_collections(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, CollectionBwt]]:
    for batch in batches:
        for index, serialised in enumerate(batch["transform"]):
            yield batch.slice(index, 1), CollectionBwt.from_bytes(serialised.as_py())
