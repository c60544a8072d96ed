"""Corpus-wide n-gram counts, delivered to the documents that hold those n-grams.

A row per n-gram occurrence, joined to a table of counts, would move many times the corpus and send every
"of the" to one task. Here documents are packed into blocks of a few megabytes instead. A block sends its
distinct n-gram keys, with its own counts, to shards that each own a range of keys. A shard adds up what
all blocks sent and returns the totals in the order of the request. A block names a key once however
often it holds it.

If every block wrote to every shard, messages would grow with the square of the corpus, and the owner of a
common key would hear from all blocks. So nobody writes to more than ``FAN_OUT`` receivers. With more shards than
that, requests pass through relays, which add up the counts of a few senders for a wide range of keys and cut it
into narrower ones. Totals return the same way. Each hop is one more shuffle of the keys in either direction; by
default one hop serves 32 GiB of text, and two serve 128 TiB.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tierwise.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    map_text_chunks,
    lengths_to_offsets,
    sorted_distinct,
)
from tierwise.llm.words import mix64
from tierwise.runtime import materialize

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_SHARD = 2
FAN_OUT = 4_096

_REQUEST_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_AGGREGATED_REQUEST_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])
_TOTAL_DTYPE = np.dtype("<i8")
_MESSAGE_SCHEMA = "sender long, receiver long, message binary"

# From a block's rows to its keys (unsigned 64-bit hashes, ascending) and its own count of each.
KeyCountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
ShardStatFn = Callable[[np.ndarray], int]


@dataclass(frozen=True)
class ShuffleStage:
    """One step towards the shards. There is a receiver for each of the key ``ranges`` and ``groups`` of senders."""

    ranges: int
    groups: int
    record: np.dtype

    def send(
        self, sender: int, seat: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """One message per range of the ascending keys, to the receivers of the group that ``seat`` falls in."""
        ranges, lengths = np.unique(
            (keys >> 32).astype(np.int64) * self.ranges >> 32, return_counts=True
        )
        return pa.record_batch(
            {
                "sender": np.full(len(ranges), sender),
                "receiver": ranges * self.groups + seat % self.groups,
                "message": _encode_messages(
                    np.rec.fromarrays([keys, counts], dtype=self.record), lengths
                ),
            }
        )


def route(shards: int, fan_out: int = FAN_OUT) -> list[ShuffleStage]:
    """The fewest hops that reach at least this many shards. All cut their ranges into equally many parts."""
    if fan_out < 2:
        raise ValueError("The fan-out must be 2 or more.")
    hops = next(hops for hops in itertools.count(1) if fan_out**hops >= shards)
    parts = next(parts for parts in itertools.count(1) if parts**hops >= shards)
    return [
        ShuffleStage(
            parts**n,
            parts ** (hops - n),
            _REQUEST_DTYPE if n == 1 else _AGGREGATED_REQUEST_DTYPE,
        )
        for n in range(1, hops + 1)
    ]


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text``, packed once into the shared folder, so that every pass sees the same blocks."""

    packed: DataFrame
    text_bytes: int
    shards: int
    fan_out: int = FAN_OUT

    @classmethod
    def pack(cls, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> Self:
        """Pack rows as they come, without a shuffle. A text longer than ``block_bytes`` is a block of its own."""
        blocks = map_text_chunks(
            rows, _serialize_block, "text_bytes long, payload binary", block_bytes
        )
        packed = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        text_bytes = packed.agg(F.sum("text_bytes")).first()[0] or 0
        shards = math.ceil(text_bytes / (BLOCKS_PER_SHARD * block_bytes))
        return cls(
            packed,
            text_bytes,
            max(shards, rows.sparkSession.sparkContext.defaultParallelism),
        )

    def with_corpus_counts(
        self,
        count_keys: KeyCountFn,
        finish: Callable[..., pa.Table],
        schema: str,
        census: ShardStatFn | None = None,
    ) -> DataFrame:
        """Call ``finish`` with each block's rows and the corpus-wide totals of its keys, in their order.

        A ``census`` sees each shard's distinct keys that have a total above 0. The sum of its results is then a
        third argument of ``finish``. It reads the same shuffle as the replies, so nothing more is written.
        """
        hops = route(self.shards, self.fan_out)

        def each_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            rows = _deserialize_block(block["payload"][0])
            return finish(
                rows,
                _decode_totals(replies),
                *(block["census"].to_pylist() if census else ()),
            )

        def take_census(asked: pa.Table) -> pa.Table:
            requests, _ = _decode_messages(asked["message"], hops[-1].record)
            return pa.table(
                {
                    "census": [
                        census(sorted_distinct(requests["key"][requests["count"] > 0]))
                    ]
                }
            )

        blocks = self.packed.select("block", "payload")
        shards = map_batches(
            blocks, partial(_build_requests, count_keys, hops[0]), _MESSAGE_SCHEMA
        ).groupBy("receiver")
        relays = []
        for hop, onward in itertools.pairwise(hops):
            relays.append((hop, shards))
            shards = _relay_requests(hop, shards, onward)
        if census:
            total = shards.applyInArrow(take_census, "census long").agg(F.sum("census"))
            blocks = blocks.withColumn("census", total.scalar())
        replies = _build_replies(hops[-1], shards)
        for hop, receivers in reversed(relays):
            replies = _relay_replies(hop, receivers, replies)
        return blocks.groupBy("block").cogroup(replies).applyInArrow(each_block, schema)


class _AggregatedRequests:
    """What one receiver was asked: the distinct ``keys`` in ascending order, and the ``sums`` of their counts."""

    def __init__(self, hop: ShuffleStage, asked: pa.Table):
        requests, self._lengths = _decode_messages(asked["message"], hop.record)
        self.keys, self._key_of = np.unique(requests["key"], return_inverse=True)
        self.sums = np.bincount(self._key_of, requests["count"]).astype(_TOTAL_DTYPE)
        self._addresses = asked.select(["sender", "receiver"])

    def answer(self, totals: np.ndarray) -> pa.Table:
        """Each request's totals, given those of ``keys``. A reply keeps the addresses of its request."""
        return self._addresses.append_column(
            "message", _encode_messages(totals[self._key_of], self._lengths)
        )


def _build_requests(
    count_keys: KeyCountFn, hop: ShuffleStage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seats = mix64(batch["block"].to_numpy().astype(np.uint64)).tolist()
        for block, seat, payload in zip(
            batch["block"].to_pylist(), seats, batch["payload"], strict=True
        ):
            yield hop.send(block, seat, *count_keys(_deserialize_block(payload)))


def _relay_requests(
    hop: ShuffleStage, relays: GroupedData, onward: ShuffleStage
) -> GroupedData:
    def each_relay(asked: pa.Table) -> pa.Table:
        inbox = _AggregatedRequests(hop, asked)
        relay = asked["receiver"][0].as_py()
        return pa.table(onward.send(relay, relay, inbox.keys, inbox.sums))

    return relays.applyInArrow(each_relay, _MESSAGE_SCHEMA).groupBy("receiver")


def _build_replies(hop: ShuffleStage, shards: GroupedData) -> GroupedData:
    def each_shard(asked: pa.Table) -> pa.Table:
        inbox = _AggregatedRequests(hop, asked)
        return inbox.answer(inbox.sums)

    return shards.applyInArrow(each_shard, _MESSAGE_SCHEMA).groupBy("sender")


def _relay_replies(
    hop: ShuffleStage, relays: GroupedData, replies: GroupedData
) -> GroupedData:
    def each_relay(asked: pa.Table, answered: pa.Table) -> pa.Table:
        return _AggregatedRequests(hop, asked).answer(_decode_totals(answered))

    return (
        relays.cogroup(replies)
        .applyInArrow(each_relay, _MESSAGE_SCHEMA)
        .groupBy("sender")
    )


def _decode_totals(replies: pa.Table) -> np.ndarray:
    """The totals of one sender's keys, in the order of those keys."""
    return _decode_messages(replies.sort_by("receiver")["message"], _TOTAL_DTYPE)[0]


def _serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    text_bytes = pc.sum(pc.binary_length(rows["text"]), min_count=0).as_py()
    return pa.record_batch(
        {"text_bytes": [text_bytes], "payload": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _byte_shuffle_positions(lengths: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Where each record's first, second, ... byte lies in messages of these lengths.

    A message holds the first bytes of all its records, then the second bytes, and so on. The high bytes of
    sorted keys and small counts then form long runs, which the shuffle's compression removes.
    """
    starts = lengths_to_offsets(lengths)
    step = np.repeat(lengths, lengths)
    places = np.arange(starts[-1]) + np.repeat(starts[:-1] * (width - 1), lengths)
    for _ in range(width):
        yield places
        places += step


def _encode_messages(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of records as one message each."""
    width = records.dtype.itemsize
    source = np.asarray(records).view(np.uint8).reshape(-1, width)
    data = np.empty(records.nbytes, np.uint8)
    for byte, places in enumerate(_byte_shuffle_positions(lengths, width)):
        data[places] = source[:, byte]
    return to_binary_array(data, lengths_to_offsets(lengths) * width)


def _decode_messages(
    messages: pa.ChunkedArray, record: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The records of all messages, and how many each of them held."""
    data, offsets = flatten_bytes(messages)
    lengths = np.diff(offsets) // record.itemsize
    records = np.empty((lengths.sum(), record.itemsize), np.uint8)
    for byte, places in enumerate(_byte_shuffle_positions(lengths, record.itemsize)):
        records[:, byte] = data[places]
    return records.reshape(-1).view(record), lengths
