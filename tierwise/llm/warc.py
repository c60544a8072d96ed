"""Read and write Zstandard-compressed WARC archives (``.warc.zst``) on the executors.

An archive starts with a skippable frame that holds a compression dictionary, followed by one frame per
record, so any record can be decoded from its offset alone. File I/O goes through Spark's own writer and
reader, so any file system is supported and a failed or retried task leaves no partial archive.
Files keep Spark's ``part-*.txt`` names, because renaming a file on an object store requires a copy.
"""

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.llm.large_files import (
    MAX_IN_MEMORY_FILE_BYTES,
    FileBytes,
    StreamedFile,
    read_binary_files,
    iter_file_contents,
    find,
)
from tierwise.llm.skew import join_salted
from tierwise.llm.tasks import map_batches
from tierwise.runtime import MAX_BROADCAST_ROWS, materialize, union_all
from tierwise.sources.files import Folder

MANIFEST = "archives.manifest"
WRITTEN_NAMES = "part-*.txt"
STANDARD_NAMES = "*.warc.zst"

ARCHIVE_BYTES = 16 * 2**20
BATCH_BYTES = 4 * 2**20
DICTIONARY_BYTES = 64 * 2**10
DICTIONARY_PAGES = 400
DICTIONARY_PAGE_BYTES = 8 * 2**10

# Constants defined by the WARC 1.1 and Zstandard specifications.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = (
    "archive string, offset long, frame_bytes long, record_id string, record_type string, target_uri string, "
    "date string, refers_to string, payload_digest string, payload_bytes long, payload binary, error string"
)
PAGE_ID_PATTERN = r"^<urn:page:(-?\d+):"

_DECODE_CHUNK_BYTES = 2**14
_FRAME_MAGIC_BYTES = FRAME_MAGIC.to_bytes(4, "little")


class ArchiveError(ValueError):
    """Raised when an archive is malformed or a record is inconsistent with its headers."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder of archives.

    The payload is the UTF-8 HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest ``page_id`` is stored as a response and the others as revisits of it. Null ids sort
    lowest, and duplicate rows produce identical records. A null URL becomes ``about:blank``. Record ids embed the
    page id (see ``PAGE_ID_PATTERN``). An archive rolls over once it reaches ``archive_bytes``, but a page is never
    split. Empty input produces a folder with no records, and other columns are not read. The manifest is written last.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("binary"), payload
    )
    date = captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pack = partial(_pack_archives, _train_dictionary(df, date), date, archive_bytes)
    archives = map_batches(
        _mark_revisits(df, min_revisit_bytes), pack, "archive binary"
    )
    archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder, "none", "\n")
    spark = pages.sparkSession
    Folder(spark, folder).write_json(
        MANIFEST, {"bytes": sum(_archive_bytes_by_folder(spark, folder).values())}
    )


def read_archives(
    spark: SparkSession,
    path: str,
    keep_errors: bool = False,
    whole_bytes: int = MAX_IN_MEMORY_FILE_BYTES,
) -> DataFrame:
    """Read ``.warc.zst`` files and ``write_archives`` output under ``path`` as one ``RECORD_SCHEMA`` row per record.

    Frame checksums, versions, mandatory fields, lengths and digests are validated. A corrupt record fails the job,
    or with ``keep_errors`` produces a row with only its location and an ``error``, and reading resumes at the next
    frame. ``payload`` is the body after the HTTP headers. A revisit has none, and reports the size and digest of
    the payload it refers to. Each archive is read by one task; those larger than ``whole_bytes`` are streamed, with
    the same result. A ``write_archives`` folder must be complete: a missing manifest or archive is always an error.
    """
    for folder_path, actual_bytes in _archive_bytes_by_folder(spark, path).items():
        if not ((folder := Folder(spark, folder_path)) / MANIFEST).exists():
            raise ArchiveError(
                f"{folder_path} has no manifest, so it was not written to the end."
            )
        if actual_bytes != (expected_bytes := folder.read_json(MANIFEST)["bytes"]):
            raise ArchiveError(
                f"Found {actual_bytes} bytes of archives in {folder_path}, but {expected_bytes} were written."
            )
    patterns = WRITTEN_NAMES, STANDARD_NAMES
    files = union_all(
        read_binary_files(spark, path, pattern, whole_bytes, _FRAME_MAGIC_BYTES)
        for pattern in patterns
    )
    return map_batches(
        files,
        partial(
            _read_files, to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)), keep_errors
        ),
        RECORD_SCHEMA,
    )


def read_records(archive: FileBytes) -> Iterator[dict[str, Any]]:
    """Yield an archive's records as dicts of ``RECORD_SCHEMA`` fields, with an ``error`` for each corrupt frame."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        end, record = None, None
        try:
            if (magic := _read_uint32(archive, start)) in SKIPPABLE_MAGICS:
                end = _skippable_frame_end(archive, start)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(archive[start + 8 : end])
            else:
                content, end = _decode_frame(decompressor, archive, start)
                record = _parse_record(content)
        except (ArchiveError, zstandard.ZstdError) as error:
            end, record = end or find(archive, _FRAME_MAGIC_BYTES, start + 1), {
                "error": str(error)
            }
        if record:
            yield {"offset": start, "frame_bytes": end - start, **record}
        start = end


def _archive_bytes_by_folder(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the total archive size of each Spark output folder under ``path``, without opening any file."""
    path_glob = f"{{{WRITTEN_NAMES},{MANIFEST}}}"
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=path_glob, recursiveFileLookup=True
    )
    size = F.when(F.col("path").endswith(MANIFEST), 0).otherwise(F.col("length"))
    return dict(
        files.groupBy(F.regexp_replace("path", "/[^/]*$", ""))
        .agg(F.sum(size))
        .collect()
    )


def _read_files(
    schema: pa.Schema, keep_errors: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse archive files and yield their records in batches of about ``BATCH_BYTES``."""
    rows, buffered_bytes = [], 0
    for path, archive in iter_file_contents(batches):
        for record in read_records(archive):
            if "error" in record and not keep_errors:
                raise ArchiveError(
                    f"{path} at byte {record['offset']}: {record['error']}"
                )
            if isinstance(archive, StreamedFile):
                archive.forget_before(record["offset"] + record["frame_bytes"])
            rows.append({"archive": path, **record})
            buffered_bytes += record["frame_bytes"] + len(record.get("payload") or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_uint32(data: FileBytes, start: int) -> int:
    return int.from_bytes(data[start : start + 4], "little")


def _skippable_frame_end(archive: FileBytes, start: int) -> int:
    end = start + 8 + _read_uint32(archive, start + 4)
    if end > len(archive):
        raise ArchiveError("the archive ends inside a skippable frame")
    return end


def _build_decompressor(dictionary: memoryview) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a dictionary that is either raw or itself compressed without a dictionary."""
    if _read_uint32(dictionary, 0) == FRAME_MAGIC:
        dictionary, _ = _decode_frame(zstandard.ZstdDecompressor(), dictionary, 0)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dictionary)))


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, data: FileBytes, start: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``start`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    chunks = []
    offset = start
    while not stream.eof:
        if offset == len(data):
            raise ArchiveError("the archive ends inside a frame")
        chunks.append(stream.decompress(data[offset : offset + _DECODE_CHUNK_BYTES]))
        offset = min(offset + _DECODE_CHUNK_BYTES, len(data))
    return b"".join(chunks), offset - len(stream.unused_data)


def _parse_record(record: bytes) -> dict[str, Any]:
    header, _, rest = record.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS or not all(":" in line for line in lines):
        raise ArchiveError("the frame does not start with a WARC header")
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    block = rest.removesuffix(BLANK_LINE)
    if len(block) == len(rest) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError(
            f"the frame does not hold one block of {fields['content-length']} bytes and a blank line"
        )
    _check_digest(fields, "warc-block-digest", block)

    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    if fields["warc-type"] == "revisit":
        length_match = re.search(rb"(?im)^content-length: *(\d{1,18})\b", http_headers)
        payload = None
        payload_bytes = length_match and int(length_match[1])
    else:
        payload_bytes = len(payload)
        if (
            "warc-truncated" not in fields
            and b"transfer-encoding" not in http_headers.lower()
        ):
            _check_digest(fields, "warc-payload-digest", payload)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": payload_bytes,
        "payload": payload,
    }


def _check_digest(fields: dict[str, str], field_name: str, data: bytes) -> None:
    """Validate ``data`` against a digest header. Digests are optional, and may be encoded in base32 or hex."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise ArchiveError(f"{field_name} does not match the content")


def _mark_revisits(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each payload's ``digest`` and ``size``. For revisits, set ``refers_to`` and clear the payload."""
    df = df.withColumns(
        {"digest": F.unhex(F.sha1("payload")), "size": F.length("payload")}
    )
    duplicates = df.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = materialize(
        duplicates.agg(
            F.max("page_id").alias("response"), F.count("*").alias("pages")
        ).where("pages > 1")
    )
    if duplicates.count() <= MAX_BROADCAST_ROWS:
        df = df.join(F.broadcast(duplicates), "digest", "left")
    else:
        df = join_salted(df, duplicates, ["digest"], ["page_id"], "left")
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")
    )
    payload = F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b""))
    return df.select(
        "page_id",
        "url",
        "digest",
        "size",
        refers_to.alias("refers_to"),
        payload.alias("payload"),
    )


def _format_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    digest: bytes,
    size: int,
    refers_to: int | None,
    payload: bytes,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % size
        + payload
    )
    digest_b32 = base64.b32encode(digest).decode()
    lines = [
        VERSIONS[-1],
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}:{digest_b32}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or b'about:blank', safe=b'%:/?#[]@!$&()*+,;=\x27')}",
        f"WARC-Payload-Digest: sha1:{digest_b32}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Profile: {REVISIT_PROFILE}",
            f"WARC-Refers-To: <urn:page:{refers_to}:{digest_b32}>",
        ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def _train_dictionary(df: DataFrame, date: str) -> bytes:
    """Train a compression dictionary on the first bytes of a few pages. It affects record size, never content.

    Synthetic revisit records are added so that training has enough samples even with very few pages.
    """
    prefixes = df.select(F.substring("payload", 1, DICTIONARY_PAGE_BYTES)).take(
        DICTIONARY_PAGES
    )
    samples = [
        _format_record(
            date, 0, None, hashlib.sha1(page).digest(), len(page), None, page
        )
        for (page,) in prefixes
    ]
    samples += [
        _format_record(date, n, None, hashlib.sha1(bytes(n)).digest(), n, n + 1, b"")
        for n in range(64)
    ]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _skippable_frame_header(magic: int, length: int) -> bytes:
    return magic.to_bytes(4, "little") + length.to_bytes(4, "little")


def _pack_archives(
    dictionary: bytes, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per archive. Each ends with a skippable frame header that absorbs the newline Spark appends."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)

    def build_archive(records: Iterable[bytes]) -> pa.RecordBatch:
        header = _skippable_frame_header(DICTIONARY_MAGIC, len(compressed_dict))
        trailer = _skippable_frame_header(SKIPPABLE_MAGICS[0], 1)
        return pa.record_batch(
            {"archive": [b"".join([header, compressed_dict, *records, trailer])]}
        )

    frames, buffered_bytes = [], 0
    for batch in batches:
        header_columns = (
            column.to_pylist() for column in batch.drop_columns("payload").columns
        )
        for *fields, payload in zip(*header_columns, batch["payload"], strict=True):
            frames.append(
                compressor.compress(_format_record(date, *fields, payload.as_py()))
            )
            buffered_bytes += len(frames[-1])
            if buffered_bytes >= archive_bytes:
                yield build_archive(frames)
                frames, buffered_bytes = [], 0
    if frames:
        yield build_archive(frames)
