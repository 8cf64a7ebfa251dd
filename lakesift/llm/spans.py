"""Spark SQL expression builders for text spans. Offsets are in code points, and end offsets are exclusive."""

from lakesift.functions.sql import let, literal


def prefix_scan(values: str, combine: str) -> str:
    """Build an inclusive prefix scan that doubles its stride on each pass. ``combine`` has two ``{}`` placeholders."""
    strides = f"transform(sequence(0, int(log2(greatest(size({values}), 1)))), power -> shiftleft(1, power))"
    combined = combine.format("own", "sofar[place - reach]")
    scan_pass = f"transform(sofar, (own, place) -> IF(place >= reach, {combined}, own))"
    return f"aggregate({strides}, {values}, (sofar, reach) -> {scan_pass})"


def find_matches_with_offsets(text: str, pattern: str, context_chars: int) -> str:
    """Build SQL for the leftmost non-overlapping matches: ``start``, ``end``, ``value``, ``before`` and ``after``.

    No built-in function returns all match offsets. A cumulative sum of match and gap lengths gives them without
    rescanning the text for each match. The ``before`` and ``after`` context stops at the adjacent match.
    """
    match_struct = f"""named_struct(
        'start', ends[i] - length(hit), 'end', ends[i], 'value', hit,
        'before', right(gaps[i], {context_chars}), 'after', left(gaps[i + 1], {context_chars}))"""
    expr = let(
        "ends",
        prefix_scan("strides", "{} + {}"),
        f"transform(hits, (hit, i) -> {match_struct})",
    )
    expr = let(
        "strides",
        "transform(hits, (hit, i) -> bigint(length(gaps[i]) + length(hit)))",
        expr,
    )
    expr = let(
        "gaps", f"IF(size(hits) > 0, split({text}, {literal(pattern)}), NULL)", expr
    )
    return let("hits", f"regexp_extract_all({text}, {literal(pattern)}, 0)", expr)


def mask_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span with ``[KIND]``. Overlapping spans are merged and take the first span's kind.

    The text is sliced as fixed-width UTF-32, so the cost of a slice depends on its length rather than its offset.
    """

    def slice_text(start: str, end: str) -> str:
        # Prepend a space so the decoder cannot mistake the first character for a byte order mark.
        utf32_slice = f"concat(X'00000020', substring(wide, int(4 * {start} + 1), int(4 * ({end} - {start}))))"
        return f"substring(decode({utf32_slice}, 'UTF-32'), 2)"

    prev_end = "coalesce(get(reaches, i - 1), 0)"
    segment = f"IF(span.start >= {prev_end}, concat({slice_text(prev_end, 'span.start')}, '[', upper(span.kind), ']'), '')"
    tail = slice_text("element_at(reaches, -1)", "length(wide) DIV 4")
    masked = (
        f"concat(array_join(transform(ordered, (span, i) -> {segment}), ''), {tail})"
    )
    masked = let(
        "reaches",
        let("ends", "ordered.end", prefix_scan("ends", "greatest({}, {})")),
        masked,
    )
    masked = let(
        "ordered",
        f"sort_array(transform({spans}, span -> struct(span.start, span.end, span.kind)))",
        masked,
    )
    return f"IF(size({spans}) > 0, {let('wide', f"encode({text}, 'UTF-32')", masked)}, {text})"


def format_spans(spans: str) -> str:
    """Build SQL that formats spans as a comma-separated list of ``kind:start:end``."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
