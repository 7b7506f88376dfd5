"""Test reading and writing files in the landing directory."""

import gzip

from daybook.sources.landing import (
    repartition_by_file,
    has_content_column,
    list_files,
    read_lines,
    split_content_into_lines,
    write_files,
)
from tests.support import create_df, collect_sorted_rows


def write(spark, landing_dir, *rows):
    lines_df = create_df(spark, "file string, place int, line string", rows)
    write_files(
        repartition_by_file(lines_df, "file"), "file", str(landing_dir), ["place"]
    )
    return sorted(
        (path.name, path.read_text("utf-8")) for path in landing_dir.glob("*/*")
    )


def test_writes_complete_ordered_files_without_per_file_directories(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        ("a.csv", 3, "é"),
        ("a.csv", 1, "first"),
        ("../b.csv", 1, "only"),
        ("a.csv", 2, None),
    ]
    written_files = write(spark, tmp_path / "new 100% folder", *rows)
    assert written_files == [
        ("file=..%2Fb.csv", "only\n"),
        ("file=a.csv", "first\n\né\n"),
    ]


def test_reusing_file_name_does_not_overwrite_existing_file(spark, tmp_path):
    write(spark, tmp_path, ("a.csv", 1, "earlier"))
    assert write(spark, tmp_path, ("a.csv", 1, "later")) == [
        ("file=a.csv", "earlier\n"),
        ("file=a.csv", "later\n"),
    ]


def test_split_content_matches_line_reader_byte_for_byte(spark, tmp_path):
    # Synthetic files with byte order marks, mixed line endings and invalid UTF-8.
    bom = "\ufeff".encode()
    mixed_encoding = b"h\ncaf\xe9\n\xc3\xa9\n\xff\xe9"
    contents = [
        b"a\r\n\nb\r",
        b"a\n\n",
        b"\n",
        bom,
        bom * 2 + "é\n".encode(),
        bom + mixed_encoding,
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    split_lines_df = split_content_into_lines(
        list_files(spark, str(tmp_path)).small_contents
    )
    columns = ("path", "file_bytes", "modified_at", "split", "binary(line)")
    assert collect_sorted_rows(
        split_lines_df.selectExpr(*columns)
    ) == collect_sorted_rows(read_lines(spark, str(tmp_path)).selectExpr(*columns))


def test_large_and_compressed_files_use_line_reader_without_duplicate_reads(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1KB"})
    for name, content in {
        "small.csv": b"s" * 1024,
        "large.csv": b"l" * 1025,
        "a.csv.gz": gzip.compress(b"z"),
    }.items():
        (tmp_path / name).write_bytes(content)
    listing = list_files(spark, str(tmp_path))
    (tmp_path / "small.csv").write_text("grown" * 1024)
    (_, small_files_df), (_, lines_df) = listing.read(
        listing.files.rows, ["path"], read_lines
    )
    assert collect_sorted_rows(small_files_df.select("content")) == [("grown" * 1024,)]
    assert not has_content_column(lines_df) and collect_sorted_rows(
        lines_df.select("line")
    ) == [("l" * 1025,), ("z",)]


def test_filtered_out_file_is_not_opened(spark, tmp_path):
    for name in ("wanted.csv", "other.csv"):
        (tmp_path / name).write_text(name)
    listing = list_files(spark, str(tmp_path))
    (tmp_path / "other.csv").unlink()
    [(_, content_df)] = listing.read(
        listing.files.rows.filter("endswith(path, 'wanted.csv')"), ["path"], read_lines
    )
    assert collect_sorted_rows(content_df.select("content")) == [("wanted.csv",)]
