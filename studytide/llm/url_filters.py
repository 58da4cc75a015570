"""Classify web captures against the blocklists and allowlists in effect at fetch time.

A list entry is valid until the next entry for the same pattern. Entries are bucketed into 30-day
periods, and both the validity intervals and the as-of join are computed per period. This avoids
sorting a pattern's very long history in a single task or comparing all of it with each capture.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.llm.frames import materialize

# Ordered from lowest to highest precedence.
ACTIONS = ["remove", "allow", "block"]
PERIOD_SECONDS = 30 * 24 * 3600
_URL_REGEX = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/\\?#]*@)?+"
    r"(\[[^\]]*\]|[^/\\?#:\s]*+)(?::\d*+)?([/\\][^?#]*+|\s*+)(?:[?#]|$)"
)
_HOST_REGEX = r"^(?:[\p{L}\p{N}_.-]+|\[[0-9a-f:.]+\])$"
_IP_ADDRESS_REGEX = r"^(?:[\d.]+|\[.*)$"
_ENTRY_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` interval of each ``action`` per ``list_name`` and normalised ``pattern``.

    ``entries`` has ``list_name``, ``pattern`` (a host, optionally with a path), ``action`` (``block``,
    ``allow`` or ``remove``) and the timestamp ``dated_at``. Timestamp ties are broken by action
    precedence. A null date means an unbounded start, a null ``valid_to`` means an unbounded end, and a
    null list name becomes an empty string. Entries with an invalid pattern or action are ignored.
    """
    host, path = _parse_host_and_path(F.regexp_replace("pattern", r"^\s*\*\.", ""))
    parsed = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.when(host.isNotNull(), F.concat_ws("/", host, path)).alias("pattern"),
        F.col("dated_at").cast("timestamp").alias("valid_from"),
        F.array_position(F.lit(ACTIONS), F.lower("action"))
        .cast("int")
        .alias("strength"),
    )
    grouped = parsed.filter("pattern IS NOT NULL AND strength > 0").groupBy(
        *_ENTRY_KEYS, "valid_from"
    )
    period = F.coalesce(
        F.floor(F.unix_seconds("valid_from") / PERIOD_SECONDS), F.lit(-(2**62))
    )
    deduped = grouped.agg(
        F.element_at(F.lit(ACTIONS), F.max("strength")).alias("action")
    ).withColumn("period", period)

    periods = deduped.groupBy(*_ENTRY_KEYS, "period").agg(
        F.min("valid_from").alias("period_from")
    )
    period_window = Window.partitionBy(*_ENTRY_KEYS).orderBy("period")
    periods = periods.withColumn("period_to", F.lead("period_from").over(period_window))
    next_start = F.lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEYS, "period").orderBy("valid_from")
    )
    return deduped.join(periods, [*_ENTRY_KEYS, "period"]).withColumn(
        "valid_to", F.coalesce(next_start, "period_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url``, ``fetched_at``, ``host``, ``verdict``, ``kept`` and matched entry.

    A pattern matches its host including subdomains, and its path including subpaths. Scheme, port,
    query and host case are ignored, internationalised hosts are converted to punycode, and ``.`` and
    ``..`` path segments are resolved. Entries valid at ``fetched_at`` are ranked by most path segments,
    then most host labels, then block over allow, then list name descending. The verdict is ``block``,
    ``allow``, ``unlisted``, or ``invalid`` for a null or unparseable URL; ``kept`` is false for
    ``block`` and ``invalid``.

    Captures with a null timestamp use the latest entries. Duplicate rows are preserved and extra
    columns are ignored. With no entries every valid URL is unlisted, and empty ``captures`` returns
    an empty DataFrame.
    """
    intervals = materialize(
        build_validity_intervals(entries).filter(F.col("action") != "remove")
    )
    host, path = _parse_host_and_path(F.col("url"))
    fetched_at = F.col("fetched_at").cast("timestamp")
    parsed = captures.select(
        "page_id", "url", fetched_at, host.alias("host"), path.alias("path")
    )
    capture_key = F.md5(
        F.to_json(F.struct("host", "path", F.unix_micros("fetched_at").alias("time")))
    )
    parsed = materialize(parsed.withColumn("capture", F.unhex(capture_key)))

    periods = materialize(
        intervals.select(*_ENTRY_KEYS, "period", "period_from", "period_to").distinct()
    )
    in_period = (
        _candidate_patterns(parsed, periods)
        .join(periods, "pattern")
        .filter(_in_interval("period_from", "period_to"))
    )
    active = in_period.join(intervals, [*_ENTRY_KEYS, "period"]).filter(
        _in_interval("valid_from", "valid_to")
    )
    entry = F.struct(
        "n_segments", "n_labels", "action", *_ENTRY_KEYS, "valid_from", "valid_to"
    )
    best_matches = materialize(
        active.groupBy("capture").agg(F.max(entry).alias("entry"))
    )

    verdict = F.when(F.col("host").isNull(), "invalid").otherwise(
        F.coalesce("entry.action", F.lit("unlisted"))
    )
    return parsed.join(best_matches, "capture", "left").select(
        "page_id",
        "url",
        "fetched_at",
        "host",
        verdict.alias("verdict"),
        verdict.isin("allow", "unlisted").alias("kept"),
        *(f"entry.{name}" for name in (*_ENTRY_KEYS, "valid_from", "valid_to")),
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercase host (null if missing or invalid) and the decoded, normalised path segments."""
    host = F.btrim(
        _to_punycode(F.lower(F.regexp_extract(url, _URL_REGEX, 1))), F.lit(".")
    )
    path = F.btrim(F.regexp_extract(url, _URL_REGEX, 2), F.lit(" \t\r\n"))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return F.when(host.rlike(_HOST_REGEX), host), _normalise_path_segments(
        F.split(decoded, r"[/\\]")
    )


def _to_punycode(host: Column) -> Column:
    """Convert an internationalised host to punycode, leaving it unchanged if conversion fails."""
    encoded = F.try_reflect(F.lit("java.net.IDN"), F.lit("toASCII"), host)
    return F.coalesce(F.when(F.octet_length(host) > F.length(host), encoded), host)


def _normalise_path_segments(segments: Column) -> Column:
    """Drop empty and ``.`` segments, and resolve each ``..`` by removing the preceding segment."""

    def make_state(to_skip: Column, path: Column) -> Column:
        return F.struct(to_skip.alias("to_skip"), path.alias("path"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", make_state(acc.to_skip + 1, acc.path))
            .when(acc.to_skip > 0, make_state(acc.to_skip - 1, acc.path))
            .otherwise(make_state(acc.to_skip, F.concat(F.lit("/"), segment, acc.path)))
        )

    resolved = F.aggregate(
        F.reverse(segments), make_state(F.lit(0), F.lit("")), merge_segment
    )
    return F.array_remove(F.split(resolved.path, "/"), "")


def _candidate_patterns(captures: DataFrame, patterns: DataFrame) -> DataFrame:
    """Generate every pattern that could match each capture, up to the maximum depth found in ``patterns``."""
    label_count = F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))
    max_labels, max_segments = patterns.agg(
        F.max(label_count), F.max(F.size(F.split("pattern", "/")) - 1)
    ).first()
    labels = F.when(F.col("host").rlike(_IP_ADDRESS_REGEX), F.array("host")).otherwise(
        F.split("host", r"\.")
    )
    path = F.slice("path", 1, max_segments or 0)
    valid_captures = captures.filter(F.col("host").isNotNull())
    candidates = (
        valid_captures.select(
            "capture", "fetched_at", labels.alias("labels"), path.alias("path")
        )
        .distinct()
        .withColumn(
            "n_labels",
            F.explode(
                F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels or 1)))
            ),
        )
        .withColumn("n_segments", F.explode(F.sequence(F.lit(0), F.size("path"))))
    )
    domain = F.array_join(F.slice("labels", -F.col("n_labels"), F.col("n_labels")), ".")
    pattern = F.concat_ws("/", domain, F.slice("path", 1, F.col("n_segments")))
    return candidates.select(
        "capture", "fetched_at", "n_labels", "n_segments", pattern.alias("pattern")
    )


def _in_interval(start_col: str, end_col: str) -> Column:
    fetched_at = F.col("fetched_at")
    return F.coalesce(F.col(start_col) <= fetched_at, F.lit(True)) & (
        F.col(end_col).isNull() | (fetched_at < F.col(end_col))
    )
