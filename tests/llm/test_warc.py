"""Tests for WARC round trips and compatibility with a standard Zstandard decoder. Corrupt archives are synthetic."""

import base64
import datetime as dt
import hashlib
import io
import random
import shutil

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import random_words
from tests.support import assert_rows_equal, session_settings
from tierwise.llm.large_files import StreamedFile, WindowedFile, read_binary_files, find
from tierwise.llm.warc import (
    MANIFEST,
    ArchiveError,
    read_archives,
    read_records,
    write_archives,
)

PAGES_SCHEMA = "page_id bigint, url string, html string, digest int"
CAPTURED_AT = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
RECORD_HEADER = b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\nWARC-Date:\r\n 2026-03-01T00:00:00Z\r\n"
RECORD = RECORD_HEADER + b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
compress = zstandard.ZstdCompressor(write_checksum=True).compress


def record_id(page_id, html):
    digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_page_id(
    spark, table, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tierwise.llm.warc.MAX_BROADCAST_ROWS", broadcast_rows)
    responses = [
        (9, "é"),
        (4, ""),
        (5, "a\r\n\r\nWARC/1.1\0"),
        (6, "twice"),
        (6, "twice"),
        (None, "no id"),
    ]
    responses += [(-7, " ".join(random_words(0, 900_000)))]
    revisits = [(1, "é", 9), (None, "é", 9), (3, None, 4)]
    rows = [
        (page[0], "http://a/ b\r\nX: é" if page[0] else None, page[1], 0)
        for page in responses + revisits
    ]
    write_archives(table(PAGES_SCHEMA, rows), str(tmp_path / "out"), CAPTURED_AT)
    records_df = read_archives(spark, str(tmp_path / "out"))
    expected = [
        (record_id(page_id, html), "response", None, len(html.encode()), html.encode())
        for page_id, html in responses
    ]
    expected += [
        (
            record_id(page_id, html),
            "revisit",
            record_id(ref_id, html),
            2 * bool(html),
            None,
        )
        for page_id, html, ref_id in revisits
    ]
    assert_rows_equal(
        records_df.select(
            "record_id", "record_type", "refers_to", "payload_bytes", "payload"
        ),
        expected,
    )
    assert_rows_equal(
        records_df.select("target_uri").distinct(),
        [("about:blank",), ("http://a/%20b%0D%0AX:%20%C3%A9",)],
    )


def test_archives_contain_dictionary_then_one_frame_per_record(spark, table, tmp_path):
    rows = [
        (n, f"http://a/{n}", "tiny" if n < 3 else " ".join(random_words(n, 80)), 0)
        for n in range(300)
    ]
    write_archives(
        table(PAGES_SCHEMA, rows).coalesce(1),
        str(tmp_path / "out"),
        CAPTURED_AT,
        5,
        archive_bytes=20_000,
    )
    records = read_archives(spark, str(tmp_path)).collect()
    assert len(records) == 300 and {record.record_type for record in records} == {
        "response"
    }
    assert len(files := list(tmp_path.glob("out/part-*"))) > 2
    for file in files:
        data = file.read_bytes()
        assert data[:4] == bytes.fromhex("5d2a4d18")
        dictionary = zstandard.decompress(
            data[8 : 8 + int.from_bytes(data[4:8], "little")]
        )
        decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
        file_records = [
            record for record in records if record.archive.endswith(file.name)
        ]
        frames = [
            decoder.decompress(data[record.offset :][: record.frame_bytes])
            for record in file_records
        ]
        assert all(
            frame.endswith(record.payload + b"\r\n\r\n")
            for frame, record in zip(frames, file_records, strict=True)
        )
        assert decoder.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read() == b"".join(frames)
        assert all(
            "error" in record
            for record in read_records(memoryview(data[file_records[0].offset :]))
        )


CORRUPT_ARCHIVES = {
    "checksum": compress(RECORD)[:-1] + b"?",
    "WARC header": compress(RECORD.replace(b"WARC/1.0", b"WARC/9")),
    "lacks warc-type": compress(RECORD.replace(b"WARC-Type", b"Other")),
    "block of 6 bytes": compress(RECORD.replace(b"Length: 5", b"Length: 6")),
    "block of 5 bytes": compress(RECORD + RECORD),
    "blank line": compress(RECORD[:-4]),
    "block-digest": compress(
        RECORD.replace(
            RECORD_HEADER, RECORD_HEADER + b"WARC-Block-Digest: sha1:AAAA\r\n"
        )
    ),
    "payload-digest": compress(
        RECORD.replace(
            RECORD_HEADER, RECORD_HEADER + b"WARC-Payload-Digest: sha256:00\r\n"
        )
    ),
    "frame descriptor": b"not a frame",
}


@pytest.mark.parametrize("message", CORRUPT_ARCHIVES)
def test_reports_corrupt_record_and_continues_reading(message):
    first, corrupt, last = read_records(
        memoryview(compress(RECORD) + CORRUPT_ARCHIVES[message] + compress(RECORD))
    )
    assert (
        first["payload"] == last["payload"] == b"hello"
        and last["date"] == "2026-03-01T00:00:00Z"
    )
    assert message in corrupt["error"] and corrupt["frame_bytes"] == len(
        CORRUPT_ARCHIVES[message]
    )


def test_truncated_archive_raises_unless_keep_errors_is_set(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((compress(RECORD) * 2)[:-9])
    with pytest.raises(PythonException, match="ends inside a frame"):
        read_archives(spark, str(tmp_path)).collect()
    records_df = read_archives(spark, str(tmp_path), keep_errors=True)
    assert_rows_equal(
        records_df.select("payload", "error"),
        [(b"hello", None), (None, "the archive ends inside a frame")],
    )


@pytest.mark.parametrize("window_bytes", [1, 7, 2**15])
def test_records_and_errors_are_independent_of_window_size(window_bytes):
    data = compress(RECORD).join(
        [*CORRUPT_ARCHIVES.values(), bytes(200_000), compress(RECORD)[:-9]]
    )
    assert list(
        read_records(WindowedFile(pa.BufferReader(data), window_bytes))
    ) == list(read_records(memoryview(data)))


def test_find_matches_across_chunk_boundaries():
    assert [
        find(memoryview(b"abc..abc.ab"), b"abc", start, step=2)
        for start in (0, 1, 5, 6)
    ] == [0, 5, 5, 11]


def test_large_archives_are_read_incrementally_with_identical_records(
    spark, table, tmp_path
):
    folder = tmp_path / "50% of é"
    rows = [
        (n, f"http://a/{n}", " ".join(random_words(n % 90, 80)), 0) for n in range(100)
    ]
    write_archives(table(PAGES_SCHEMA, rows).coalesce(1), str(folder), CAPTURED_AT)
    (folder / "small.warc.zst").write_bytes(compress(RECORD))
    txt_df, warc_df = (
        read_binary_files(spark, str(folder), pattern, whole_bytes=1_000)
        for pattern in ("*.txt", "*.warc.zst")
    )
    contents_df = txt_df.union(warc_df).select("content")
    assert_rows_equal(contents_df, [(None,), (compress(RECORD),)])
    expected = read_archives(spark, str(folder)).collect()
    assert len(expected) == 101
    assert_rows_equal(read_archives(spark, str(folder), whole_bytes=1_000), expected)


def test_reads_large_remote_archives_using_only_session_config(spark, table, tmp_path):
    """Only Hadoop can resolve this file system. One record contains the frame magic number, and one file ends with it."""
    folder = tmp_path / "a+b c"
    magic = compress(b"")[:4]
    rows = [
        (n, f"http://a/{n}", " ".join(random_words(n % 90, 80)), 0) for n in range(100)
    ]
    write_archives(
        table(PAGES_SCHEMA, rows).coalesce(1),
        str(folder),
        CAPTURED_AT,
        archive_bytes=20_000,
    )
    random_payload = random.Random(7).randbytes(40_000) + magic
    embedded_magic_frame = compress(
        RECORD_HEADER + b"Content-Length: 40004\r\n\r\n" + random_payload + b"\r\n\r\n"
    )
    assert embedded_magic_frame.count(magic) == 2
    (folder / "faulty.warc.zst").write_bytes(
        compress(RECORD).join([embedded_magic_frame, *CORRUPT_ARCHIVES.values(), magic])
    )
    (folder / "small.warc.zst").write_bytes(compress(RECORD))
    spark.conf.set("fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri())
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, spark_conf):
        expected = read_archives(
            spark, "viewfs://archives/crawl", keep_errors=True
        ).collect()
        assert_rows_equal(
            read_archives(
                spark, "viewfs://archives/crawl", keep_errors=True, whole_bytes=1_000
            ),
            expected,
        )
    assert len(expected) == 104 + 2 * len(CORRUPT_ARCHIVES) and random_payload in [
        record.payload for record in expected
    ]


def test_streamed_file_reads_lazily_evicts_on_demand_and_detects_truncation():
    chunks = iter([b"abc", b"", b"defg", b"hi"])
    file = StreamedFile(chunks, 9)
    assert file[2:5] == b"cde" and file[:1] == b"a"
    file.forget_before(4)
    assert file[4:7] == b"efg" and list(chunks) == [b"hi"]
    with pytest.raises(IndexError, match="forgotten"):
        file[3:5]
    with pytest.raises(OSError, match="ended before"):
        file[4:]


def test_incomplete_archive_folder_raises(spark, table, tmp_path):
    rows = [(n, None, " ".join(random_words(n, 80)), 0) for n in range(9)]
    write_archives(
        table(PAGES_SCHEMA, rows).coalesce(1),
        str(tmp_path / "out"),
        CAPTURED_AT,
        archive_bytes=1,
    )
    missing_files_by_error = {
        "manifest": MANIFEST,
        "were": min(tmp_path.glob("out/part-*")).name,
        "Found 0 bytes": "part-*",
    }
    for i, (message, pattern) in enumerate(missing_files_by_error.items()):
        partial_copy = shutil.copytree(
            tmp_path / "out",
            tmp_path / f"copy {i}/out",
            ignore=shutil.ignore_patterns(pattern),
        )
        with pytest.raises(ArchiveError, match=message):
            read_archives(spark, str(partial_copy.parent), keep_errors=True)


def test_reads_archive_larger_than_spark_binary_size_limit(spark, tmp_path):
    padding_bytes = 3 * 2**30
    with (tmp_path / "sparse.warc.zst").open("wb") as file:
        file.write(bytes.fromhex("502a4d18") + padding_bytes.to_bytes(4, "little"))
        file.seek(padding_bytes, io.SEEK_CUR)
        file.write(compress(RECORD))
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("offset", "payload"),
        [(padding_bytes + 8, b"hello")],
    )


def test_empty_input_returns_no_records(spark, table, tmp_path):
    write_archives(table(PAGES_SCHEMA, []), str(tmp_path / "out"), CAPTURED_AT)
    assert read_archives(spark, str(tmp_path / "out")).collect() == []
