"""Column expressions for arrays of spans: structs with a ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CODE_POINTS = 1024


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them sorted.

    With starts and ends sorted independently, there is a gap wherever a start is greater than the previous end.
    """

    def merge_endpoints(endpoints: Column) -> Column:
        starts, ends = endpoints.starts, endpoints.ends
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(
        F.struct(
            F.sort_array(spans.start).alias("starts"),
            F.sort_array(spans.end).alias("ends"),
        ),
        merge_endpoints,
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of ``text`` with ``replacement``. Spans must be sorted, disjoint and measured in code points.

    ``substr`` scans from the beginning of the string, so each retained segment is extracted from only the chunks
    it overlaps. Runtime then scales with the text length plus the number of spans, rather than with their product.
    """
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(text))

    def extract_segment(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk, last_chunk = (
            F.floor(offset / CHUNK_CODE_POINTS).cast("int") for offset in (start, end)
        )
        chunk_text = F.array_join(
            F.transform(
                F.sequence(first_chunk, last_chunk), lambda i: F.get(chunks, i)
            ),
            "",
        )
        return F.substr(chunk_text, start % CHUNK_CODE_POINTS + 1, end - start)

    def extract_retained_segments(chunks: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: extract_segment(chunks, start, end)
        )

    text_chunks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{CHUNK_CODE_POINTS}}}+"), 0
    )
    return F.array_join(bind_once(text_chunks, extract_retained_segments), replacement)
