"""Field paths such as ``geo_location.lat``, in which back-quotes make a dot part of a name."""

import re
from collections.abc import Sequence

from lakesift.functions.sql import literal

_SEGMENT_PATTERN = r"(`[^`]*`|[^.]*)\."
_BACKTICK_QUOTED_PATTERN = r"^`([^`]*)`$"


def parse_path(path: str) -> tuple[str, ...]:
    """Split a path known at planning time into its field names."""
    return tuple(
        re.sub(_BACKTICK_QUOTED_PATTERN, r"\1", segment)
        for segment in re.findall(_SEGMENT_PATTERN, path + ".")
    )


def format_path(names: Sequence[str]) -> str:
    return ".".join(f"`{name}`" if "." in name else name for name in names)


def split_path(path: str) -> str:
    """Split a path stored in a column into an array of field names."""
    segments = (
        f"regexp_extract_all(concat({path}, '.'), {literal(_SEGMENT_PATTERN)}, 1)"
    )
    return f"transform({segments}, step -> regexp_replace(step, {literal(_BACKTICK_QUOTED_PATTERN)}, '$1'))"


def quote_dotted(name: str) -> str:
    return f"IF(contains({name}, '.'), concat('`', {name}, '`'), {name})"


def join_path(names: str) -> str:
    """Join an array of field names into a dotted path."""
    return f"array_join(transform({names}, step -> {quote_dotted('step')}), '.')"
