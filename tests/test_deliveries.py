"""Test CSV parsing and CSV-based builds against Python's `csv` module. Malformed files are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import json
import lzma
import math
import random
import re
import uuid
import zipfile
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from rowprose.functions.csv_fields import NA_VALUES
from rowprose.operators import csv_records
from rowprose.queries import builds_sql, deliveries, privacy_sql, streams
from rowprose.sources import byte_ranges
from rowprose.sources.compression import DECOMPRESSORS
from rowprose.sources.deliveries import (
    DELIVERIES_SCHEMA,
    PIECES_SCHEMA,
    read_csv_files,
    read_deliveries,
    split_deliveries,
    split_pieces,
)
from rowprose.sources.files import read_head_and_tail
from rowprose.sources.tables import HOUSEHOLD, SCHEMAS
from rowprose.workspace import OUTPUT_SETTING
from tests.helpers import arrow_table, assert_same_rows, connect, frame, read_table_rows

LOCATION_COLUMNS = ("kelurahan_desa", "kecamatan", "kabupaten_kota", "provinsi")


@dataclass
class CsvFile:
    file_id: int
    n_lines: int
    header: list[str]
    records: list[dict[str, str]]
    source_lines: list[int]


def read_with_python(file_id, content, encoding):
    text = content.decode(
        "latin-1" if encoding == "iso-8859-1" else "utf-8-sig", "replace"
    )
    lines = io.StringIO(text, newline="").readlines()
    reader, rows, n_read = csv.reader(lines), {}, 0
    for row in reader:
        if lines[n_read].strip(" \t\r\n"):
            rows[n_read + 1] = row
        n_read = reader.line_num
    header, *body = rows.values() or [[]]
    records = [
        {
            name: field
            for name, field in zip(header, row, strict=False)
            if field not in NA_VALUES
        }
        for row in body
    ]
    return CsvFile(file_id, max(len(lines) - 1, 0), header, records, list(rows)[1:])


def number(field):
    try:
        value = float(field)
    except ValueError:
        return None
    return (
        value
        if math.isfinite(value) and set(field) <= set(" +-.eE0123456789")
        else None
    )


def cast_field(field, dtype):
    if field is None or dtype == "string":
        return field
    value = number(field)
    if value is None or dtype == "double":
        return value
    return int(value) if -(2**31) <= int(value) < 2**31 else None


def get_invalid_fields(record):
    return {
        name: record[name]
        for name in HOUSEHOLD.strict
        if name in record and number(record[name]) is None
    }


def enumerate_records(files):
    return [
        (file, record_no, record)
        for file in files
        for record_no, record in enumerate(file.records, 1)
    ]


def cast_record(record):
    return {
        name: cast_field(record.get(name), dtype)
        for name, dtype in HOUSEHOLD.columns.items()
    }


def run_reference_sql(files, data_dir, sql, blanks=()):
    """Run SQL on a `households` view of the valid records, replacing household_id with (file_id, record_no) in the result."""
    valid = [
        (file, record_no, record)
        for file, record_no, record in enumerate_records(files)
        if not get_invalid_fields(record)
    ]
    rows = [
        {
            "household_id": index,
            **cast_record(record),
            **{name: "" for name in blanks if name not in file.header},
        }
        for index, (file, _, record) in enumerate(valid)
    ]
    connection = connect(data_dir)
    connection.from_arrow(arrow_table(rows, SCHEMAS["households"])).create_view(
        "households"
    )
    return [
        (valid[index][0].file_id, valid[index][1], *rest)
        for index, *rest in connection.sql(sql).fetchall()
    ]


@pytest.fixture(scope="module")
def files(data_dir):
    rows = read_table_rows(data_dir, "survey_files")
    return [
        read_with_python(row["file_id"], row["file_bytes"], row["file_encoding"])
        for row in rows
    ]


@pytest.fixture(scope="module")
def chats(files, data_dir):
    return run_reference_sql(
        files,
        data_dir,
        builds_sql.BUILD_CHAT_DATASET_FROM_TABLE,
        blanks=LOCATION_COLUMNS,
    )


@pytest.fixture(scope="module")
def gaps(files):
    counts = Counter(
        (name, file.file_id)
        for file, _, record in enumerate_records(files)
        for name in file.header
        if name not in record
    )
    counts_by_column = {
        name: [n for (column, _), n in counts.items() if column == name]
        for name, _ in counts
    }
    return [
        (name, sum(file_counts), len(file_counts))
        for name, file_counts in counts_by_column.items()
    ]


def test_scan(spark, data_dir, files):
    expected = [
        (file.file_id, record_no, *cast_record(record).values())
        for file, record_no, record in enumerate_records(files)
    ]
    assert_same_rows(deliveries.csv_scan(spark, data_dir).collect(), expected)


def test_line_counts(spark, data_dir, files):
    expected = [(file.file_id, file.n_lines, len(file.records)) for file in files]
    assert_same_rows(deliveries.source_line_count(spark, data_dir).collect(), expected)


def test_missing_fields(spark, data_dir, gaps):
    assert_same_rows(deliveries.missing_profile(spark, data_dir).collect(), gaps)


def test_schema_report(spark, data_dir, files):
    def infer_type(fields):
        if all(re.fullmatch(" *[+-]?[0-9]+ *", field) for field in fields):
            return "integer" if fields else "empty"
        return "text" if None in map(number, fields) else "decimal"

    expected = []
    for file in files:
        expected += [
            (file.file_id, name, "absent", None, None)
            for name in HOUSEHOLD.columns.keys() - set(file.header)
        ]
        for position, name in enumerate(file.header, 1):
            dtype = infer_type(
                [record[name] for record in file.records if name in record]
            )
            expected.append(
                (
                    file.file_id,
                    name,
                    "present" if name in HOUSEHOLD.columns else "extra",
                    position,
                    dtype,
                )
            )
    assert_same_rows(deliveries.csv_schema_report(spark, data_dir).collect(), expected)


def test_input_is_split_into_valid_and_quarantined_records(
    spark, data_dir, files, spark_settings, tmp_path
):
    spark_settings({OUTPUT_SETTING: str(tmp_path)})
    expected = [
        (
            file.file_id,
            record_no,
            ",".join(invalid_fields),
            *map(invalid_fields.get, HOUSEHOLD.strict),
        )
        for file, record_no, record in enumerate_records(files)
        if (invalid_fields := get_invalid_fields(record))
    ]
    assert_same_rows(deliveries.quarantine_rows(spark, data_dir).collect(), expected)
    assert spark.read.parquet(f"{tmp_path}/*/kept").count() == len(
        enumerate_records(files)
    ) - len(expected)


def test_ingest(spark, data_dir, files):
    expected = run_reference_sql(files, data_dir, privacy_sql.CLEAN_TABLE)
    assert_same_rows(
        deliveries.ingest_clean_deliveries(spark, data_dir).collect(), expected
    )


def test_streaming_build_matches_batch_build(spark, data_dir, chats):
    assert_same_rows(
        streams.stream_build_chat_dataset(spark, data_dir).collect(), chats
    )


def test_large_file_is_distributed_across_partitions(spark):
    content = "\n".join(["n", *map(str, range(1, 20_001))]).encode()
    blocks = split_deliveries(
        frame(spark, [(1, "large.csv", None, content)], DELIVERIES_SCHEMA)
    )
    rows = (
        csv_records.parse_csv_blocks(blocks, {"n": "int"})
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.record_no, row.n) for row in rows) == [
        (n, n) for n in range(1, 20_001)
    ]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def awkward_csv(index, line_ends, n_records=300):
    """Generate CSV bytes with BOM-prefixed records and quoted fields containing line breaks and record-like text."""
    rng = random.Random(index)
    fields = [
        "x",
        "é",
        "",
        '5" pipe',
        '""',
        '"a,b"',
        '"say ""hi"""',
        '"\n"',
        '"1\n\n2,3\n4"',
        '",\n,"',
        '"""\n"""',
    ]
    records = [
        f"\ufeff,{index},{rng.choice(fields)},{rng.choice(fields)}\n"
        for _ in range(n_records)
    ]
    body = "".join(record + rng.choice(["", "", "\n", " \t\n"]) for record in records)
    text = (
        "\ufeff"
        + "\n" * (index % 3)
        + f'mark,file,a,"b"\n{body}x,{index},"la\n\nst"'
        + "\n" * (index % 4)
    )
    return re.sub("\n", lambda _: rng.choice(line_ends), text).encode()


def assert_matches_python_reader(blocks, contents, encoding=None):
    columns = ("mark", "file", "a", "b")
    files = [
        read_with_python(index, content, encoding)
        for index, content in enumerate(contents)
    ]
    parsed_df = csv_records.parse_csv_blocks(blocks, dict.fromkeys(columns, "string"))
    assert_same_rows(
        parsed_df.select("record_no", "source_line", *columns).collect(),
        [
            (n, file.source_lines[n - 1], *map(record.get, columns))
            for file, n, record in enumerate_records(files)
        ],
    )
    counts_df = csv_records.line_counts(blocks).drop("file_id")
    assert_same_rows(
        counts_df.collect(), [(file.n_lines, len(file.records)) for file in files]
    )


@pytest.mark.parametrize(
    ("encoding", "whole_file_bytes", "chunk_bytes"),
    [
        ("utf-8", 10**6, 1),
        ("utf-8", 0, 1),
        ("utf-8", 1000, 100),
        ("iso-8859-1", 10**6, 1),
        ("iso-8859-1", 0, 100),
    ],
)
def test_whole_file_and_chunked_reads_match(
    spark, spark_settings, tmp_path, encoding, whole_file_bytes, chunk_bytes
):
    newline_styles = (
        ["\n"],
        ["\r"],
        ["\r\n"],
        ["\r"],
        ["\n", "\r\n", "\r"],
        ["\n", "\r\n", "\r"],
    )
    contents = [
        *map(awkward_csv, range(6), newline_styles),
        awkward_csv(6, ["\n"], 5),
        b"\xef\xbb\xbf",
        b"a,\xff\n1,2",
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"[{index}] é.csv").write_bytes(content)
    (tmp_path / "unlisted.csv").touch()
    spark_settings({"spark.sql.files.maxPartitionBytes": 2500})
    blocks = read_csv_files(
        spark, str(tmp_path), encoding, True, whole_file_bytes, chunk_bytes
    )
    assert_matches_python_reader(blocks, contents, encoding)


def make_csv_with_long_fields(line_ends):
    """Generate CSV bytes with one section per line ending and 40 KB fields at the start, middle and end."""
    long_record = b"x,0," + b"y" * 40_000
    sections = [
        awkward_csv(0, [line_end], 1000) + line_end.encode() + long_record
        for line_end in line_ends
    ]
    return b"\r".join([b"mark,file,a,b", long_record, *sections])


def get_hadoop_only_path(spark, directory):
    """Mount a directory in Hadoop ViewFs and return a path that only Spark's own readers can open."""
    mount_table = f"t{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", directory.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_arbitrary_byte_range_splits_yield_each_line_once(monkeypatch):
    rng = random.Random(1)
    for _ in range(3000):
        monkeypatch.setattr(byte_ranges, "_READ_BYTES", rng.randint(1, 9))
        content, step = bytes(
            rng.choices(b"aa\r\n", k=rng.randint(1, 30))
        ), rng.randint(1, 12)
        ranges = [
            (start, start + step, rng.randint(1, 9))
            for start in range(0, len(content), step)
        ]
        chunks = [
            chunk
            for limits in ranges
            for chunk in byte_ranges.read_lines(io.BytesIO(content), *limits)
        ]
        assert [
            line for _, chunk in chunks for line in chunk.splitlines(True)
        ] == content.splitlines(True)
        assert all(content.startswith(chunk, offset) for offset, chunk in chunks)


def test_byte_range_inside_long_line_has_bounded_read_ahead():
    stream = io.BytesIO(b"y" * 10_000_000)
    assert list(byte_ranges.read_lines(stream, 100, 200, 50)) == []
    assert stream.tell() < 2_000_000


@pytest.mark.parametrize(
    ("stretches", "name", "is_foreign"),
    [
        (["\r", "\r"], "large.csv", False),
        (["\n", "\r", "\r\n"], "100% [a]#?.csv", False),
        (["\n", "\r", "\r\n"], "large.csv.gz", False),
        (["\r", "\r"], "large.csv.bz2", False),
        (["\n", "\r", "\r\n"], "large.csv.bz2", False),
        (["\n", "\r", "\r\n"], "large.csv", True),
    ],
)
def test_large_file_splits_into_blocks_for_any_line_ending_or_field_size(
    spark, tmp_path, stretches, name, is_foreign
):
    content = make_csv_with_long_fields(stretches)
    file = tmp_path / name
    compress = {".csv": bytes, ".gz": gzip.compress, ".bz2": bz2.compress}[file.suffix]
    file.write_bytes(compress(content[:50_000]) + compress(content[50_000:]))
    path = get_hadoop_only_path(spark, tmp_path) if is_foreign else str(tmp_path)
    blocks = read_csv_files(
        spark, path, traced=True, whole_file_bytes=0, chunk_bytes=2000
    )
    assert_matches_python_reader(blocks, [content])
    assert blocks.selectExpr("max(size(records))").first()[0] < 200


def test_parsing_is_independent_of_piece_boundaries(spark):
    content = awkward_csv(0, ["\n", "\r\n", "\r"], 60)
    offsets = sorted(random.Random(1).choices(range(len(content)), k=len(content) // 2))
    pieces = [
        (n * 10**9 - 5, content[start:end])
        for n, (start, end) in enumerate(pairwise([0, *offsets, len(content)]))
    ]
    pieces_df = frame(spark, pieces, PIECES_SCHEMA).repartition(3)
    assert_matches_python_reader(
        split_pieces(pieces_df, traced=True, chunk_bytes=1), [content]
    )


def test_large_and_small_binary_values_parse_consistently(spark):
    contents = [awkward_csv(0, ["\r\n", "\r"]), awkward_csv(1, ["\n"], 5), b""]
    files_df = frame(
        spark,
        [(n, "a.csv", "iso-8859-1", content) for n, content in enumerate(contents)],
        DELIVERIES_SCHEMA,
    )
    blocks = read_deliveries(
        files_df, traced=True, whole_file_bytes=1000, chunk_bytes=97
    )
    assert_matches_python_reader(blocks, contents, "iso-8859-1")
    assert blocks.count() > 50


def test_bigint_parsing_preserves_precision(spark):
    fields = {
        "9900000000000017": 9900000000000017,
        f" -{2**63} ": -(2**63),
        "99000000000000179e-1": 9900000000000017,
    }
    fields |= {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "-1.9": -1,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    content = "\n".join(["id", *fields]).encode()
    blocks = split_deliveries(
        frame(spark, [(1, "ids.csv", None, content)], DELIVERIES_SCHEMA)
    )
    parsed_df = csv_records.parse_csv_blocks(blocks, {"id": "bigint"}).select(
        "record_no", "id"
    )
    assert sorted(parsed_df.collect()) == list(enumerate(fields.values(), 1))


def test_unclosed_quote_does_not_drop_other_records(spark, tmp_path):
    (tmp_path / "cut.csv").write_bytes(b'a\n\x80\n"open\n \t\nlater\nlast\n')
    for limits in ({}, {"whole_file_bytes": 9, "chunk_bytes": 1}):
        blocks = read_csv_files(spark, str(tmp_path), "cp1252", **limits)
        parsed_df = csv_records.parse_csv_blocks(blocks, {"a": "string"}).select(
            "record_no", "a"
        )
        assert sorted(parsed_df.collect()) == [
            (1, "€"),
            (2, '"open'),
            (3, "later"),
            (4, "last"),
        ]


def test_reads_compressed_files_and_long_fields(spark, tmp_path):
    field = 'a "b",\n' * 50_000
    content = io.StringIO()
    csv.writer(content).writerows([["text"], [field], ["end"]])
    (tmp_path / "long.csv.gz").write_bytes(gzip.compress(content.getvalue().encode()))
    (tmp_path / "short.csv.bz2").write_bytes(bz2.compress(b"text\rone"))
    parsed_df = csv_records.parse_csv_blocks(
        read_csv_files(spark, str(tmp_path)), {"text": "string"}
    )
    assert sorted(parsed_df.select("record_no", "text").collect()) == [
        (1, field),
        (1, "one"),
        (2, "end"),
    ]


def make_zip_archive(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("survey")
        archive.writestr("__MACOSX/survey/._0.csv", b"\x00\x05")
        for index, content in enumerate(contents):
            archive.writestr(f"survey/{index}.csv", content)
    return buffer.getvalue()


def compress_content(content, suffix):
    """Compress content as two concatenated streams where the format allows it, to mimic parallel compressors."""
    compressors = {
        "bz2": bz2.compress,
        "gz": gzip.compress,
        "xz": lzma.compress,
        "zst": pa.Codec("zstd").compress,
    }
    return (
        make_zip_archive(content)
        if suffix == "zip"
        else b"".join(map(compressors[suffix], (content[:999], content[999:])))
    )


@pytest.mark.parametrize(
    ("suffixes", "is_foreign"), [(["zst", "ZIP"], False), (["xz", "GZ"], True)]
)
def test_compressed_reads_match_uncompressed_content(
    spark, tmp_path, suffixes, is_foreign
):
    contents = [
        awkward_csv(index, ["\n", "\r\n", "\r"]) for index in range(len(suffixes))
    ]
    for content, suffix in zip(contents, suffixes, strict=True):
        (tmp_path / f"survey.csv.{suffix}").write_bytes(
            compress_content(content, suffix.lower())
        )
    path = get_hadoop_only_path(spark, tmp_path) if is_foreign else str(tmp_path)
    assert_matches_python_reader(
        read_csv_files(spark, path, traced=True, chunk_bytes=500), contents
    )


@pytest.mark.parametrize("suffix", DECOMPRESSORS)
def test_decompression_round_trips_and_rejects_truncated_streams(suffix):
    def decompress(compressed):
        stream = DECOMPRESSORS[suffix](pa.BufferReader(compressed))
        return b"".join(
            chunk for _, chunk in byte_ranges.read_lines(stream, 0, math.inf, 500)
        )

    content = awkward_csv(0, ["\n"])
    assert decompress(compress_content(content, suffix)) == content
    with pytest.raises((OSError, EOFError, zipfile.BadZipFile)):
        decompress(compress_content(content, suffix)[:-30])


def test_multi_file_archive_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "both.zip").write_bytes(make_zip_archive(b"a\n1", b"a\n2"))
    with pytest.raises(
        PySparkException, match=r"(?s)exactly one file, not 2.*both\.zip"
    ):
        read_csv_files(spark, str(tmp_path))


def test_reads_bzip2_head_and_tail_and_rejects_truncated_file(spark, tmp_path):
    file = tmp_path / "survey.csv.bz2"
    random_bytes = random.Random(1).randbytes(250_000)
    for streams in (
        [b""],
        [b"a,b\n,"],
        [b"a,b\n", b""],
        [b"a," * 10**6],
        [random_bytes],
        [random_bytes, b"x,y\n" * 5, b""],
    ):
        compressed = b"".join(bz2.compress(stream, 1) for stream in streams)
        content = b"".join(streams)
        file.write_bytes(compressed)
        head, tail = read_head_and_tail(spark, str(file), len(compressed), 16_384)
        assert (head, tail[-20:]) == (content[:16_384], content[-20:])
    file.write_bytes(compressed[:150_000])
    with pytest.raises(ValueError, match="cut short"):
        read_csv_files(spark, str(file))


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "no-such-code"])
def test_rejects_unsupported_encodings(spark, encoding):
    with pytest.raises(ValueError, match=encoding):
        split_deliveries(frame(spark, [], DELIVERIES_SCHEMA), encoding)
