"""Read and write binary files of token ids, Huffman-coded using corpus-wide token frequencies.

Each file is self-contained and little-endian, with these sections:

* a ``HEADER_DTYPE`` record, whose ``start`` is the number of ids in all preceding files;
* the Huffman code: one code length per id, compressed with zlib;
* one ``DOCUMENT_DTYPE`` record per document;
* the checkpoints: the 64-bit offset of each block's first bit in the stream. A document's ids are split into
  blocks of ``block_ids``, and each block can be decoded independently;
* the stream of codewords, in which each document is byte-aligned;
* the CRC-32 of all the above, followed by a newline.

Documents are encoded before sorting to minimise the size of the single shuffle. I/O goes through Spark's built-in
writer and reader, so it works on every supported file system. Files are named ``part-*.txt``, in corpus order.
"""

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.huffman import (
    MAX_CODE_BITS,
    MAX_VOCAB_SIZE,
    HuffmanCode,
    compute_code_lengths,
)
from tierwise.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    pieces,
    chunk_slices,
)
from tierwise.llm.token_ids import TOKEN_ID_DTYPE, packed, unpack_to_numpy
from tierwise.operators.ranking import SLICES_PER_TASK, balanced_slicer
from tierwise.sources.files import Folder, ScratchSpace

MAGIC = b"TOKHUF01"
MANIFEST_FILE = "_manifest.json"
HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("start", "<i8"),
        ("documents", "<i8"),
        ("block_ids", "<i4"),
        ("code_bytes", "<i4"),
    ]
)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
CHECKPOINT_DTYPE = np.dtype("<i8")

ENCODE_BATCH_SIZE = 2**18
DECODE_BATCH_SIZE = 2**21


class TokenFileError(ValueError):
    """Raised when a token file is corrupt or an output folder is incomplete."""


@dataclass(frozen=True)
class TokenFileLayout:
    """Storage settings for token files. They do not affect the data that is read back.

    Attributes:
        max_bits: Maximum codeword length. The decoding table has ``2 ** max_bits`` four-byte entries.
        block_ids: Number of ids between checkpoints.
        file_bytes: Maximum size of a file's codewords and document records. Only a single-document file may exceed it.
    """

    max_bits: int = 20
    block_ids: int = 512
    file_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_bits <= MAX_CODE_BITS
            or min(self.block_ids, self.file_bytes) < 1
        ):
            raise ValueError(
                f"Codewords have 1 to {MAX_CODE_BITS} bits, and blocks and files a positive size."
            )


def write_token_files(
    tokens_df: DataFrame, folder: str, layout: TokenFileLayout = TokenFileLayout()
) -> None:
    """Write each row's packed ``ids`` to a new folder, ordered by ``doc_id``.

    Each row is one document of any length, and null ``ids`` are treated as empty. Rows with a null ``doc_id`` sort
    last, and ties are broken by a hash of the ids. Empty input produces a folder that reads back as empty. Other
    columns are ignored. The manifest is written last, so a partially written folder cannot be read.
    """
    spark = tokens_df.sparkSession
    ids = F.coalesce("ids", F.lit(b""))
    docs_df = tokens_df.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(ids).alias("content"),
        F.monotonically_increasing_id().alias("row"),
        (F.length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        ids.alias("ids"),
    )
    with ScratchSpace(spark, "token-ids") as scratch:
        staged_df = scratch.store(docs_df, compression="zstd")
        code_lengths = compute_code_lengths(
            _count_token_ids(staged_df), layout.max_bits
        )

        sort_cols = [F.isnull("doc_id"), *map(F.col, ("doc_id", "content", "row"))]
        task_id = (F.col("_slice") / SLICES_PER_TASK).cast("int")
        assigned_df = (
            balanced_slicer(staged_df, (), sort_cols)(staged_df)
            .withColumn("task", task_id)
            .drop("_slice")
        )
        tokens_per_task = dict(
            sorted(assigned_df.groupBy("task").sum("n_tokens").collect())
        )
        task_offsets = dict(
            zip(
                tokens_per_task,
                accumulate(tokens_per_task.values(), initial=0),
                strict=False,
            )
        )

        schema = f"{assigned_df.drop('ids').schema.toNullable().toDDL()}, stream binary, checkpoints binary"
        encoded_df = map_batches(
            assigned_df, partial(_encode_documents, code_lengths, layout), schema
        )
        sorted_df = encoded_df.repartitionById(
            max(tokens_per_task, default=0) + 1, "task"
        ).sortWithinPartitions(*sort_cols)
        files_df = map_batches(
            sorted_df,
            partial(_pack_files, code_lengths, layout, task_offsets),
            "file binary",
        )
        files_df.select(F.col("file").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(folder, "none", "\n")
    Folder(spark, folder).write_json(
        MANIFEST_FILE,
        {
            "ids": sum(tokens_per_task.values()),
            "bytes": _total_file_bytes(_read_binary_files(spark, folder)),
        },
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and packed ``ids``.

    A missing manifest, a missing file or a checksum mismatch raises an error. The documents are not shuffled.
    """
    if not (Folder(spark, folder) / MANIFEST_FILE).exists():
        raise TokenFileError(
            f"{folder} has no manifest, so it was not written to the end."
        )
    if (
        _total_file_bytes(files_df := _read_binary_files(spark, folder))
        != Folder(spark, folder).read_json(MANIFEST_FILE)["bytes"]
    ):
        raise TokenFileError(
            f"{folder} does not hold the files that were written to it."
        )
    return map_batches(
        files_df.select("path", "content"),
        _read,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """A validated token file with random access. Positions are token offsets from the start of the corpus."""

    def __init__(self, content: bytes | memoryview, name: str = "The file"):
        body, checksum = memoryview(content)[:-5], int.from_bytes(
            content[-5:-1], "little"
        )
        if bytes(body[: len(MAGIC)]) != MAGIC or zlib.crc32(body) != checksum:
            raise TokenFileError(f"{name} is no token file, or it is damaged.")

        def read_section(dtype: np.dtype, count: int) -> np.ndarray:
            nonlocal body
            values = np.frombuffer(body, dtype, count)
            body = body[values.nbytes :]
            return values

        _, start, num_documents, block_size, code_bytes = read_section(HEADER_DTYPE, 1)[
            0
        ].item()
        self.code = HuffmanCode(
            np.frombuffer(
                zlib.decompress(read_section(np.dtype("u1"), code_bytes)), np.uint8
            )
        )
        self.documents = read_section(DOCUMENT_DTYPE, num_documents)
        self.bounds = start + lengths_to_offsets(self.documents["n_tokens"])
        block_starts, _ = _blocks(np.diff(self.bounds), block_size)
        self._block_bounds = np.append(start + block_starts, self.bounds[-1])
        checkpoints = read_section(CHECKPOINT_DTYPE, len(block_starts))
        self._checkpoints, self._stream = np.append(checkpoints, 8 * len(body)), body

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in the range ``[start, stop)``, decoding only the blocks that contain them."""
        if not self.bounds[0] <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"The file holds the places from {self.bounds[0]} to before {self.bounds[-1]}."
            )
        first_block = np.searchsorted(self._block_bounds, start, "right") - 1
        end_block = np.searchsorted(self._block_bounds, stop)
        bit_offsets = self._checkpoints[first_block : end_block + 1]
        bounds = self._block_bounds[first_block : end_block + 1]
        data = self._stream[bit_offsets[0] // 8 : (bit_offsets[-1] + 7) // 8]
        return self.code.decode(
            data, bit_offsets[:-1] - bit_offsets[0] // 8 * 8, np.diff(bounds)
        )[start - bounds[0] : stop - bounds[0]]


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile").filter("length > 0")


def _total_file_bytes(files_df: DataFrame) -> int:
    return files_df.agg(F.sum("length")).first()[0] or 0


def _blocks(doc_lengths: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the token offset at which each block starts, and the number of blocks per document."""
    block_counts = -(-doc_lengths // block_size)
    first_blocks = lengths_to_offsets(block_counts)
    return (
        np.repeat(
            lengths_to_offsets(doc_lengths)[:-1] - first_blocks[:-1] * block_size,
            block_counts,
        )
        + np.arange(first_blocks[-1]) * block_size,
        block_counts,
    )


def _count_token_ids(df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates, and the vocabulary size bounds the result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for ids, _ in (
            unpack_to_numpy(chunk["ids"]) for chunk in _split_batches(batches)
        ):
            if ids.max(initial=0) >= MAX_VOCAB_SIZE:
                raise ValueError(
                    f"Token ids must lie from 0 to below {MAX_VOCAB_SIZE}."
                )
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    counts_table = (
        map_batches(df.select("ids"), count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    ids, totals = (column.to_numpy() for column in counts_table.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in pieces(batch["ids"], ENCODE_BATCH_SIZE * TOKEN_ID_DTYPE.itemsize)
    )


def _encode_documents(
    code_lengths: np.ndarray, layout: TokenFileLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each document's ``ids`` with its encoded ``stream`` and ``checkpoints`` relative to its first bit."""
    code = HuffmanCode(code_lengths)
    for batch in _split_batches(batches):
        ids, doc_lengths = unpack_to_numpy(batch["ids"])
        data, byte_offsets, bit_offsets = code.encode(ids, doc_lengths)
        block_starts, block_counts = _blocks(doc_lengths, layout.block_ids)
        checkpoints = to_binary_array(
            bit_offsets[block_starts].astype(CHECKPOINT_DTYPE),
            lengths_to_offsets(block_counts) * CHECKPOINT_DTYPE.itemsize,
        )
        encoded_batch = batch.drop_columns("ids").append_column(
            "stream", to_binary_array(data, byte_offsets)
        )
        yield encoded_batch.append_column("checkpoints", checkpoints)


def _pack_files(
    code_lengths: np.ndarray,
    layout: TokenFileLayout,
    starts: Mapping[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compressed_code = zlib.compress(code_lengths)
    tokens_written = 0
    for table in _group_batches_by_file(batches, layout.file_bytes):
        doc_lengths = table["n_tokens"].to_numpy()
        doc_ids = table["doc_id"]
        start = starts[table["task"][0].as_py()] + tokens_written
        header = np.array(
            [(MAGIC, start, len(table), layout.block_ids, len(compressed_code))],
            HEADER_DTYPE,
        )
        fields = (
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(),
            doc_lengths,
        )
        stream, byte_offsets = flatten_bytes(table["stream"])
        doc_bit_offsets = np.repeat(
            8 * byte_offsets[:-1], _blocks(doc_lengths, layout.block_ids)[1]
        )
        checkpoints = (
            flatten_bytes(table["checkpoints"])[0].view(CHECKPOINT_DTYPE)
            + doc_bit_offsets
        ).astype(CHECKPOINT_DTYPE)
        documents = np.rec.fromarrays(fields, DOCUMENT_DTYPE)
        body = b"".join(
            [
                header.tobytes(),
                compressed_code,
                documents.tobytes(),
                checkpoints,
                stream,
            ]
        )
        yield pa.record_batch({"file": [body + zlib.crc32(body).to_bytes(4, "little")]})
        tokens_written += int(doc_lengths.sum())


def _group_batches_by_file(
    batches: Iterator[pa.RecordBatch], max_file_bytes: int
) -> Iterator[pa.Table]:
    pending_batches: Sequence[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        doc_bytes = (
            pc.binary_length(table["stream"]).to_numpy() + DOCUMENT_DTYPE.itemsize
        )
        *full_chunks, last_chunk = chunk_slices(doc_bytes, max_file_bytes)
        yield from (table[chunk] for chunk in full_chunks)
        pending_batches = table[last_chunk].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in (
        row
        for batch in batches
        for row in zip(batch["path"], batch["content"], strict=True)
    ):
        token_file = TokenFile(memoryview(content.as_buffer()).cast("B"), path.as_py())
        for chunk in chunk_slices(token_file.documents["n_tokens"], DECODE_BATCH_SIZE):
            documents = token_file.documents[chunk]
            bounds = token_file.bounds[chunk.start : chunk.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": packed(
                        token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )
