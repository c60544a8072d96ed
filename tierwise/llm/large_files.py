"""Read binary files inside Spark tasks, with memory usage independent of file size.

Spark's binary reader loads each file as a single value, which only suits small files. Large files in remote storage
are instead streamed through Spark's text reader as consecutive chunks, so they use the same configuration and
credentials as small files. Large files on a mounted disk need neither, so tasks read them one window at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import PurePath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_IN_MEMORY_FILE_BYTES = 64 * 2**20
WINDOW_BYTES = 8 * 2**20

_LOCAL_FILE_SCHEME = "file:"
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


class WindowedFile:
    """A view of an open file that supports ``len`` and slicing. Only the most recently read window is in memory."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = WINDOW_BYTES):
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._start, self._window = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> memoryview:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._window):
            length = min(max(stop - start, self._window_bytes), self._size - start)
            self._start, self._window = start, memoryview(
                self._file.read_at(length, start)
            )
        return self._window[start - self._start : stop - self._start]


class StreamedFile:
    """A view of a file's consecutive chunks that supports ``len`` and slicing. Chunks are fetched lazily."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self._stretches, self._size = iter(chunks), size
        self._start, self._held = 0, bytearray()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> memoryview:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start:
            raise IndexError(f"The bytes before {self._start} have been forgotten.")
        while self._start + len(self._held) < stop:
            if (chunk := next(self._stretches, None)) is None:
                raise OSError(f"A file ended before its {self._size} bytes.")
            self._held += chunk
        return memoryview(self._held[start - self._start : stop - self._start])

    def forget_before(self, offset: int) -> None:
        """Discard the buffered bytes before ``offset``."""
        num_bytes = min(max(offset - self._start, 0), len(self._held))
        del self._held[:num_bytes]
        self._start += num_bytes


FileBytes = memoryview | WindowedFile | StreamedFile


def read_binary_files(
    spark: SparkSession,
    path: str,
    pattern: str,
    whole_bytes: int = MAX_IN_MEMORY_FILE_BYTES,
    delimiter: bytes = b"\n",
) -> DataFrame:
    """Read matching files under ``path`` as ``path``, ``size`` and ``content`` rows for ``iter_file_contents``.

    ``pattern`` must end in a literal extension. Files larger than ``whole_bytes`` have null content if mounted, and
    otherwise one row per chunk, split on ``delimiter``. Each chunk must fit in a single value (under 2 GB).
    """
    listing_options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    # Spark treats files with a codec's extension as compressed and reads each in one task. This codec is a no-op.
    # Its option key differs in shaded Hadoop builds, so read the key from the class.
    codec = getattr(spark._jvm, _PASSTHROUGH_CODEC)
    codec_options = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        codec.OPT_EXTENSION: PurePath(pattern).suffix,
    }
    delimiter_options = {
        "lineSep": delimiter.decode("ISO-8859-1"),
        "encoding": "ISO-8859-1",
    }
    files_df = spark.read.load(path, "binaryFile", **listing_options)
    chunks_df = spark.read.load(
        path, "text", **listing_options, **codec_options, **delimiter_options
    )

    uri = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    is_large = size > whole_bytes
    is_mounted = uri.startswith(_LOCAL_FILE_SCHEME)
    decoded_path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    chunk = F.concat(F.col("value").cast("binary"), F.lit(delimiter))
    small_files_df = files_df.filter(~is_large).select(
        "path", size.alias("size"), "content"
    )
    large_mounted_df = files_df.filter(is_large & is_mounted).select(
        "path", size, F.lit(None)
    )
    return small_files_df.union(large_mounted_df).union(
        chunks_df.filter(is_large & ~is_mounted).select(decoded_path, size, chunk)
    )


def iter_file_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, FileBytes]]:
    """Yield each file's path and bytes from a task's ``read_binary_files`` rows, valid until the next iteration."""
    rows = chain.from_iterable(
        zip(
            batch["path"].to_pylist(),
            batch["size"].to_pylist(),
            batch["content"],
            strict=True,
        )
        for batch in batches
    )
    for (path, size), file_rows in groupby(rows, itemgetter(0, 1)):
        contents = map(itemgetter(2), file_rows)
        if not (first_chunk := next(contents)).is_valid:
            with pa.OSFile(path.removeprefix(_LOCAL_FILE_SCHEME)) as file:
                yield path, WindowedFile(file)
        elif len(first_chunk.as_buffer()) == size:
            yield path, memoryview(first_chunk.as_buffer()).cast("B")
        else:
            yield path, StreamedFile(
                (content.as_py() for content in chain([first_chunk], contents)), size
            )


def find(data: FileBytes, pattern: bytes, start: int, step: int = 2**16) -> int:
    """Return the first offset of ``pattern`` at or after ``start``, or ``len(data)`` if it is not found."""
    for offset in range(start, len(data), step):
        if (
            index := bytes(data[offset : offset + step + len(pattern) - 1]).find(
                pattern
            )
        ) >= 0:
            return offset + index
    return len(data)
