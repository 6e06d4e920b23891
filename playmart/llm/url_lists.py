"""Point-in-time URL filtering against the block and allow lists in effect at fetch time.

Domains change owners and sites get cleaned up, so the current blocklist does not apply to older
crawls. Dated list entries are converted to validity intervals, and an as-of join finds the entries
in effect for each capture. All logic uses native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    least,
    lit,
    lower,
    nullifzero,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from playmart.functions.times import epoch_micros
from playmart.llm.as_of import join_as_of
from playmart.llm.documents import unique_column_name
from playmart.llm.expressions import (
    expand_with_pushdown_barrier,
    let,
    record,
    sanitize_text,
)
from playmart.llm.urls import parse_url_parts
from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.joins import alias_columns
from playmart.session import scratch_table

# Actions in ascending precedence, used to break ties on the same list, pattern and date.
REMOVE, ALLOW, BLOCK = ACTIONS = ("remove", "allow", "block")
UNLISTED, INVALID = "unlisted", "invalid"

_RULE_KEY = ["list_name", "pattern"]
_DETAIL_COLUMNS = [*_RULE_KEY, "valid_from", "valid_to"]


def _place(url: Column) -> Column:
    """Split a URL into host ``labels``, path ``segments`` and ``query`` (including the ``?``)."""

    def split_parts(parts: Column) -> Column:
        return record(
            labels=split(parts.host, r"\."),
            segments=array_remove(split(parts.path, "/"), ""),
            query=when(parts.query != "", concat(lit("?"), parts.query)).otherwise(""),
        )

    return let(
        parse_url_parts(url), lambda parts: when(parts.isNotNull(), split_parts(parts))
    )


def _pattern(labels: Column, segments: Column) -> Column:
    return array_join(concat(array(array_join(labels, ".")), segments), "/")


def _specificity(pattern: Column) -> list[Column]:
    host_and_path = substring_index(pattern, "?", 1)
    return alias_columns(
        labels=size(split(substring_index(host_and_path, "/", 1), r"\.")),
        segments=size(split(host_and_path, "/")) - 1,
        has_query=pattern.contains("?"),
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries into validity intervals for block and allow rules.

    Each entry has ``list_name``, ``pattern``, ``action``, ``dated`` and a nullable ``expires``.
    Intervals run from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). ``valid_to`` is the
    earlier of the expiry and the list's next entry for the pattern, or null if neither exists.
    Entries missing a date, a known action or a host in their pattern are ignored. A null
    ``list_name`` is treated as an empty string.
    """
    pattern_parts = _place(regexp_replace("pattern", r"\A\s*\*?\.", ""))
    normalized_entry = record(
        list_name=sanitize_text("list_name"),
        pattern=let(
            pattern_parts,
            lambda parts: concat(_pattern(parts.labels, parts.segments), parts.query),
        ),
        dated=col("dated").cast("timestamp_ntz"),
        rank=nullifzero(array_position(lit(list(ACTIONS)), lower("action"))),
        expires=col("expires").cast("timestamp_ntz"),
    )
    top_ranked_entry = F.max(
        struct("rank", col("expires").isNull().alias("is_lasting"), "expires")
    )
    changes = scratch_table(
        entries.select(expand_with_pushdown_barrier(normalized_entry))
        .dropna(subset=["pattern", "dated", "rank"])
        .groupBy(*_RULE_KEY, "dated")
        .agg(top_ranked_entry.alias("entry"))
        .withColumn("countdown", -epoch_micros("dated"))
    )
    # An as-of join on the negated timestamp finds the next entry instead of the previous one.
    with_next_entry = join_as_of(
        changes, changes.drop("entry"), _RULE_KEY, "countdown", strictly_earlier=True
    )
    intervals = with_next_entry.select(
        *_RULE_KEY,
        element_at(lit(list(ACTIONS)), col("entry.rank").cast("int")).alias("action"),
        col("dated").alias("valid_from"),
        least("version.dated", "entry.expires").alias("valid_to"),
    )
    return intervals.filter(
        f"action != '{REMOVE}' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def _candidate_patterns(
    url: Column, max_labels: int, max_segments: int, include_query: bool
) -> Column:
    """Return every combination of domain suffix and path prefix, up to the given limits.

    If ``include_query`` is set, also combine each domain suffix with the full path and query.
    """

    def build_patterns(parts: Column) -> Column:
        label_counts = sequence(lit(1), least(size(parts.labels), lit(max_labels)))
        path_depths = sequence(lit(0), least(size(parts.segments), lit(max_segments)))

        def build_domain_patterns(label_count: Column) -> Column:
            labels = F.slice(parts.labels, -label_count, label_count)
            prefixes = transform(
                path_depths, lambda n: _pattern(labels, F.slice(parts.segments, 1, n))
            )
            full_pattern = concat(_pattern(labels, parts.segments), parts.query)
            return (
                array_union(prefixes, array(full_pattern))
                if include_query
                else prefixes
            )

        return when(
            parts.isNotNull(), flatten(transform(label_counts, build_domain_patterns))
        )

    return let(_place(url), build_patterns)


def _fetch_time() -> Column:
    return col("fetched_at").cast("timestamp_ntz")


def _resolve_effective_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence active ``entry``, if any, per ``url`` and fetch ``time``."""
    intervals = scratch_table(build_validity_intervals(entries))
    specificity = _specificity(col("pattern"))
    max_labels, max_segments, has_queries = intervals.agg(
        *map(F.max, specificity)
    ).first()
    pattern = explode(
        _candidate_patterns(col("url"), max_labels or 1, max_segments or 0, has_queries)
    )
    candidates = captures.select(
        "url", _fetch_time().alias("time"), pattern.alias("pattern")
    )
    rules = broadcast_if_small(intervals.select(_RULE_KEY).distinct())
    matched = scratch_table(candidates.join(rules, "pattern"))

    interval = col("version")
    entry = struct(
        *specificity,
        (interval.action == BLOCK).alias("blocks"),
        *_RULE_KEY,
        *alias_columns(
            action=interval.action, valid_from=interval.time, valid_to=interval.valid_to
        ),
    )
    has_ended = (col("time") >= interval.valid_to).eqNullSafe(True)
    return (
        join_as_of(
            matched,
            intervals.withColumnRenamed("valid_from", "time"),
            _RULE_KEY,
            "time",
        )
        .filter(interval.isNotNull() & ~has_ended)
        .groupBy("url", "time")
        .agg(F.max(entry).alias("entry"))
    )


def _join_decisions(
    captures: DataFrame, decisions: DataFrame, how: str
) -> tuple[DataFrame, list[str]]:
    prefix = unique_column_name(captures, "listed")
    aliases = [f"{prefix}_{column}" for column in decisions.columns]
    join_condition = (col("url") == col(aliases[0])) & (
        _fetch_time() == col(aliases[1])
    )
    return (
        captures.join(
            broadcast_if_small(decisions.toDF(*aliases)), join_condition, how
        ),
        aliases,
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` using the list entries in effect at ``fetched_at``.

    A pattern is a domain, which also matches its subdomains, optionally followed by whole path
    segments: ``example.com/forum``. A pattern with a query, such as ``example.com/watch?v=7``,
    matches only that exact path and parameters. See ``build_validity_intervals`` for the entry
    schema. If several entries match, precedence goes to the longest domain, then the longest
    path, then a pattern with a query, then a block, then the list name that sorts last.

    Returns all rows and columns of ``captures``, plus ``verdict`` and the selected entry's
    ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``, overwriting any columns with those
    names. The verdict is ``block``, ``allow``, ``unlisted``, or ``invalid`` if the capture has no
    host or timestamp. Duplicate captures are preserved, and entries are deduplicated. With no
    entries, all valid captures are unlisted. Empty ``captures`` produce an empty result.
    """
    joined, temp_columns = _join_decisions(
        captures, _resolve_effective_entries(captures, entries), "left"
    )
    entry = col(temp_columns[-1])
    is_invalid = parse_url_parts(col("url")).isNull() | col("fetched_at").isNull()
    verdict = coalesce(entry.action, when(is_invalid, INVALID).otherwise(UNLISTED))
    details = {name: entry[name] for name in _DETAIL_COLUMNS}
    return joined.withColumns({"verdict": verdict, **details}).drop(*temp_columns)


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out the ``captures`` that ``judge_captures`` would block, preserving the schema."""
    blocked = (
        _resolve_effective_entries(captures, entries)
        .filter("entry.blocks")
        .drop("entry")
    )
    return _join_decisions(captures, blocked, "left_anti")[0]
