"""Point-in-time filtering of captures against URL blocklists and allowlists.

A list is a changelog of timestamped entries that add or remove a pattern: a domain, which also matches its
subdomains, with an optional path prefix. The changelog is converted to validity intervals, and an as-of join
matches each capture to the intervals that contain its fetch time.

For that join, time is bucketed at multiple scales, each 16 times wider than the last, and an interval is assigned
to one or two buckets at the smallest scale that fits it. A pattern's intervals on one list do not overlap, so a
bucket holds fewer than 20 of them. This bounds the join fan-out per capture, however often its host was listed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from lakesift.functions.sql import literal, aliased_columns
from lakesift.functions.times import timestamp_to_seconds
from lakesift.operators.joins import join_summary
from lakesift.storage.workspace import materialize, materialize_with_metrics

# Captures the host and path of a URL or pattern, excluding scheme, user, port, query and fragment.
_HOST_AND_PATH_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_MAX_EPOCH_SECONDS = 1 << 44
_DECISION_COLUMNS = ("list_name", "pattern", "valid_from", "valid_to")


def build_validity_intervals(changelog_df: DataFrame) -> DataFrame:
    """Convert a changelog to rows of ``list_name``, ``pattern``, ``blocks``, ``valid_from`` and ``valid_to``.

    The input has ``list_name``, ``pattern``, ``effective_at``, ``action`` (``block``, ``allow`` or ``remove``) and
    optionally ``expires_at``. An entry is valid from ``effective_at`` until it expires or is superseded by the list's
    next entry for that pattern; ``valid_to`` is null for open-ended intervals. Timestamp ties are broken by action
    (block, then allow, then remove) and then by latest expiry; duplicates count once. Entries without a host,
    timestamp or known action are ignored, as are other columns. A null list name is treated as a regular name.
    """
    expiry_expr = (
        "expires_at"
        if "expires_at" in changelog_df.columns
        else "IF(false, effective_at, NULL) AS expires_at"
    )
    normalized_df = changelog_df.selectExpr(
        "list_name",
        f"concat_ws('/', {_extract_host('pattern')}, {_extract_path_segments('pattern')}) AS pattern",
        "effective_at AS valid_from",
        "array_position(array('remove', 'allow', 'block'), lower(action)) AS strength",
        expiry_expr,
    ).where(
        "pattern != '' AND NOT startswith(pattern, '/') AND valid_from IS NOT NULL AND strength > 0"
    )
    top_priority_expr = (
        "max(struct(strength, expires_at IS NULL AS lasting, expires_at))"
    )
    changes_df = normalized_df.groupBy("list_name", "pattern", "valid_from").agg(
        *aliased_columns(entry=top_priority_expr)
    )
    changes_df = with_next_value(
        changes_df, "valid_from", name="next_change", group=["list_name", "pattern"]
    )
    intervals_df = changes_df.where("entry.strength > 1").selectExpr(
        "list_name",
        "pattern",
        "entry.strength = 3 AS blocks",
        "valid_from",
        "least(entry.expires_at, next_change) AS valid_to",
    )
    return intervals_df.where("valid_to IS NULL OR valid_to > valid_from")


def flag_blocked_captures(captures_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag indicating whether each row's ``url`` was blocked as of ``fetched_at``.

    Intervals are start-inclusive and end-exclusive. Among active matches, precedence goes to the longest domain,
    then the longest path, then block over allow, then the latest start. The winning interval's ``list_name``,
    ``pattern``, ``valid_from`` and ``valid_to`` are added along with an ``active_entries`` count, replacing existing
    columns with those names. Host matching is case-insensitive and path matching is exact. A capture without a host
    or timestamp matches nothing and is not blocked. Duplicate captures are preserved and get the same result.
    """
    time_type = captures_df.schema["fetched_at"].dataType
    time_type = (
        time_type if isinstance(time_type, TimestampNTZType) else TimestampType()
    )
    buckets_df, metrics = materialize_with_metrics(
        _explode_time_buckets(intervals_df, time_type), labels="max(labels)"
    )
    fetch_time_expr = f"CAST(fetched_at AS {time_type.simpleString()})"
    visit_expr = f"struct({_extract_host('url')} AS host, {_extract_path_segments('url')} AS segments, {fetch_time_expr} AS at)"
    keyed_df = captures_df.selectExpr("struct(*) AS row", f"{visit_expr} AS visit")

    probes_df = _build_probe_keys(
        keyed_df.select("visit").distinct(),
        buckets_df,
        metrics["labels"] or 1,
        time_type,
    )
    active_df = probes_df.join(buckets_df, ["pattern", "scale", "slot"]).where(
        "valid_from <= visit.at AND (valid_to IS NULL OR visit.at < valid_to)"
    )
    best_match_expr = (
        "max(struct(labels, depth, blocks, valid_from, list_name, pattern, valid_to))"
    )
    decisions_df = active_df.groupBy("visit").agg(
        *aliased_columns(deciding=best_match_expr, active_entries="count(*)")
    )
    added_cols = {
        "blocked": "coalesce(deciding.blocks, false)",
        **{name: f"deciding.{name}" for name in _DECISION_COLUMNS},
        "active_entries": "coalesce(active_entries, 0)",
    }
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in captures_df.columns
        if name.lower() not in added_cols
    )
    return join_summary(keyed_df, decisions_df, ["visit"], "left").select(
        *passthrough_cols, *aliased_columns(**added_cols)
    )


def with_next_value(
    df: DataFrame, value_col: str, *, name: str, group: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the next larger ``value_col`` in the group. Values must be unique per group.

    Rows are range-partitioned first. Only each partition's minimum value enters the group-wide window,
    so a group of any size is distributed across tasks.
    """
    group_keys = ", ".join(group)
    partitioned_df = materialize(
        df.repartitionByRange(*group, value_col).selectExpr(
            "*", "spark_partition_id() AS key_range"
        )
    )
    range_min_df = partitioned_df.groupBy(*group, "key_range").agg(
        *aliased_columns(first=f"min({value_col})")
    )
    next_min_df = range_min_df.selectExpr(
        *group,
        "key_range",
        f"lead(first) OVER (PARTITION BY {group_keys} ORDER BY first) AS beyond",
    )
    local_lead_expr = f"lead({value_col}) OVER (PARTITION BY {group_keys}, key_range ORDER BY {value_col})"
    joined_df = join_summary(partitioned_df, next_min_df, [*group, "key_range"])
    return joined_df.selectExpr(
        *df.columns, f"coalesce({local_lead_expr}, beyond) AS {name}"
    )


def _explode_time_buckets(intervals_df: DataFrame, time_type: DataType) -> DataFrame:
    typed_df = intervals_df.select(
        "list_name",
        "pattern",
        "blocks",
        *(col(bound).cast(time_type) for bound in _DECISION_COLUMNS[2:]),
    )
    start = _to_epoch_seconds("valid_from", time_type)
    end = f"coalesce({_to_epoch_seconds('valid_to', time_type)}, {_MAX_EPOCH_SECONDS})"
    scaled_df = typed_df.selectExpr(
        "*",
        "split_part(pattern, '/', 1) AS domain",
        "size(split(split_part(pattern, '/', 1), '[.]')) AS labels",
        "size(split(pattern, '/')) - 1 AS depth",
        f"4 * length(hex({end} - {start})) AS scale",
    )
    return scaled_df.selectExpr(
        "*",
        f"explode(sequence(shiftright({start}, scale), shiftright({end}, scale))) AS slot",
    )


def _build_probe_keys(
    visits_df: DataFrame, buckets_df: DataFrame, max_labels: int, time_type: DataType
) -> DataFrame:
    """Build the join keys for each visit, limited to listed domains and the path depths and scales they use."""
    suffixes_expr = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(visit.host, '.', -n)))"
    domains_df = visits_df.where("visit.at IS NOT NULL").selectExpr(
        "visit", f"explode({suffixes_expr}) AS domain"
    )
    candidates_df = join_summary(
        domains_df, buckets_df.select("domain", "depth", "scale").distinct(), ["domain"]
    )
    return candidates_df.where("depth <= size(visit.segments)").selectExpr(
        "visit",
        "concat_ws('/', domain, slice(visit.segments, 1, depth)) AS pattern",
        "scale",
        f"shiftright({_to_epoch_seconds('visit.at', time_type)}, scale) AS slot",
    )


def _extract_host(url_col: str) -> str:
    return f"btrim(lower(regexp_extract({url_col}, {literal(_HOST_AND_PATH_PATTERN)}, 1)), '.*')"


def _extract_path_segments(url_col: str) -> str:
    return f"array_remove(split(regexp_extract({url_col}, {literal(_HOST_AND_PATH_PATTERN)}, 2), '/'), '')"


def _to_epoch_seconds(time_col: str, time_type: DataType) -> str:
    return (
        timestamp_to_seconds(time_col)
        if isinstance(time_type, TimestampNTZType)
        else f"unix_seconds({time_col})"
    )
