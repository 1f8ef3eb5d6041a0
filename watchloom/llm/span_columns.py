"""Column expressions that find and replace spans of a text in roughly linear time.

Positions are zero-based code point offsets, and ends are exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so long arrays are scanned in blocks.
_SCAN_BLOCK = 256
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it for every array element."""
    return F.transform(F.array(value), func)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``combine``, starting from 0."""

    def scan(block: Column, start: Column) -> Column:
        initial = F.array(start).cast("array<int>")
        totals = F.aggregate(
            block,
            initial,
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )
        return F.slice(totals, 1, F.size(block))

    def split_into_blocks(array: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(
            block_starts, lambda start: F.slice(array, start, _SCAN_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        initial_values = scan(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        return F.flatten(F.zip_with(blocks, initial_values, scan))

    return bind(bind(values, split_into_blocks), scan_blocks)


def all_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex as strings."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def locate_matches(text: Column, pattern: str) -> Column:
    """Return ``all_matches`` as structs of ``value``, ``start`` and ``end``.

    The pattern must not match the empty string.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def build_match(previous_end: Column, i: Column) -> Column:
            start = previous_end + F.length(gaps[i])
            return F.struct(
                values[i].alias("value"),
                start.alias("start"),
                (start + F.length(values[i])).alias("end"),
            )

        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            exclusive_scan(steps, lambda total, step: total + step), build_match
        )

    unmatched_parts = F.split(text, pattern)
    return bind(
        all_matches(text, pattern),
        lambda values: bind(unmatched_parts, lambda gaps: locate(values, gaps)),
    )


def filter_uncovered_spans(spans: Column, covering_spans: Column) -> Column:
    """Return the spans not contained in any of ``covering_spans``, sorted by start.

    ``spans`` must not overlap each other. A span that extends into a covering span inherits its ``replacement``,
    since the two will be replaced together.
    """

    def with_sort_keys(span_array: Column, is_candidate: bool) -> Column:
        def add_sort_key(span: Column) -> Column:
            bounds = span["start"].alias("start"), (-span["end"]).alias("minus_end")
            return F.struct(
                *bounds, F.lit(is_candidate).alias("own"), span.alias("span")
            )

        return F.transform(span_array, add_sort_key)

    def drop_covered(ordered: Column) -> Column:
        def keep_if_uncovered(covered_end: Column, i: Column) -> Column:
            span = ordered[i]["span"]
            next_span = F.get(ordered, i + 1)["span"]
            replacement = F.when(
                next_span["start"] < span["end"], next_span["replacement"]
            ).otherwise(span["replacement"])
            return F.when(
                ordered[i]["own"] & (span["end"] > covered_end),
                span.withField("replacement", replacement),
            )

        ends = F.transform(ordered, lambda span: -span["minus_end"])
        return F.array_compact(
            F.transform(
                exclusive_scan(ends, lambda max_end, end: F.greatest(max_end, end)),
                keep_if_uncovered,
            )
        )

    return bind(
        F.sort_array(
            F.concat(with_sort_keys(covering_spans, False), with_sort_keys(spans, True))
        ),
        drop_covered,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the text from each span's ``start`` to its ``end`` with its ``replacement``.

    Overlapping spans are merged and use the replacement of the earliest span, with ties going to the longest.
    """
    sentinel = F.struct(
        F.length(text).alias("start"),
        (-F.length(text)).alias("minus_end"),
        F.lit("").alias("put"),
    )
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            span["replacement"].alias("put"),
        ),
    )

    # UTF-32 uses four bytes per code point, so a substring can be sliced without scanning the text before it.
    def rebuild(utf32_text: Column, ordered: Column) -> Column:
        def build_segment(span: Column, covered_end: Column) -> Column:
            gap = F.substring(
                utf32_text, 4 * covered_end + 1, 4 * (span["start"] - covered_end)
            )
            gap_text = F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap), "UTF-32")
            return F.when(span["start"] >= covered_end, F.concat(gap_text, span["put"]))

        ends = F.transform(ordered, lambda span: -span["minus_end"])
        return F.array_join(
            F.zip_with(
                ordered,
                exclusive_scan(ends, lambda max_end, end: F.greatest(max_end, end)),
                build_segment,
            ),
            "",
        )

    sorted_spans = F.sort_array(F.concat(keyed_spans, F.array(sentinel)))
    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32_text: bind(
            sorted_spans, lambda ordered: rebuild(utf32_text, ordered)
        ),
    )
