"""Row-level column expressions that find regex matches in a text and replace spans of it.

Positions are zero-based code point offsets, and ends are exclusive. Runtime is close to linear in
the length of the text, regardless of the number of matches.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    element_at,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from reelkin.llm.corpus import let

_CHUNK_SIZE = 1024


def find_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost matches of a pattern, which must never match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus up to ``context`` characters ``before``
    and ``after`` it, truncated at the neighbouring matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(context)).alias("before"),
                left(gaps[i + 1], lit(context)).alias("after"),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an int array, doubling the stride in every pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(greatest(size(initial), lit(1)))))
        return aggregate(exponents, initial, scan_step)

    return let(values.cast("array<int>"), scan)


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span of the text with ``placeholder(span)``. Spans must be sorted by start.

    Overlapping spans are merged and replaced with the placeholder of the first.
    """

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (position / _CHUNK_SIZE).cast("int") for position in (start, end)
            )
            joined_chunks = array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return substr(joined_chunks, start % _CHUNK_SIZE + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            is_run_start = span.start >= max_ends[i]
            return when(
                is_run_start,
                concat(slice_text(max_ends[i], span.start), placeholder(span)),
            )

        tail = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), tail)

    # Indexing by code point scans from the start of the string, so split it into short chunks.
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    max_ends = prefix_scan(array_prepend(spans.end.cast("array<int>"), 0), greatest)
    return let(
        chunks,
        lambda text_chunks: let(max_ends, lambda ends: rebuild_text(text_chunks, ends)),
    )
