"""Parse WARC records (ISO 28500) and resolve not-modified revisits.

When a server responds to a crawler with "304 Not Modified", the archive stores a revisit record
without a payload. The page content must be reconstructed from the latest earlier full response,
following HTTP cache semantics (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    instr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from playmart.llm.as_of import join_as_of
from playmart.llm.expressions import (
    expand_with_pushdown_barrier,
    let,
    record,
    sanitize_text,
)
from playmart.llm.urls import canonicalize_url
from playmart.operators.dimensions import broadcast_if_small
from playmart.operators.joins import null_safe_join, alias_columns
from playmart.session import scratch_table

RESOLVED, UNVALIDATED = "resolved", "unvalidated"
MISMATCH = "validator_mismatch"
NO_RESPONSE = "no_earlier_response"
MALFORMED = "malformed"

FULL_RESPONSE_STATUSES = (200, 203)

# Hop-by-hop headers, dropped from both the stored response and the revisit.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)

# Headers that describe the stored payload. A revisit cannot override them.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)

_HEADER_TERMINATOR = "\r\n\r\n"
_NOT_MODIFIED_PROFILE_PATTERN = r"/revisit/server-not-modified>?\z"
_RESPONSE_KEY = ["response_id", "response_hash"]


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    return get(
        F.filter(headers, lambda field: _lower_name(field) == name.lower()), 0
    ).value


def _lower_name(field: Column) -> Column:
    return lower(field["name"])


def _extract_header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), _HEADER_TERMINATOR, 1)


def _extract_body(header_block: Column, message: Column) -> Column:
    return substr(message, octet_length(header_block) + len(_HEADER_TERMINATOR) + 1)


def _parse_headers(header_block: Column) -> Column:
    """Unfold header lines and parse each line after the first into ``name`` and ``value``."""

    def parse_field(line: Column) -> Column:
        value = trim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return record(name=trim(substring_index(line, ":", 1)), value=value)

    lines = split(
        regexp_replace(sanitize_text(header_block), r"\r\n[ \t]+", " "), "\r\n"
    )
    return transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_field
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the ``record`` column, which holds the bytes of one WARC record per row.

    Returns ``record_id``, ``record_type``, ``profile``, ``url``, ``captured_at`` in UTC, a
    ``truncated`` flag, and the HTTP ``status``, ``headers`` and ``payload``. A block shorter than
    its declared length is flagged as truncated. Missing or malformed fields are null.
    """
    content = col("record")
    block = col("block")
    fields = col("fields")
    content_length = header(fields, "Content-Length").try_cast("int")
    status = regexp_extract("http_head", r"\AHTTP/[\d.]+ +(\d{3})", 1).try_cast("int")
    is_complete = (length(block) == content_length) & header(
        fields, "WARC-Truncated"
    ).isNull()
    columns = alias_columns(
        record_id=header(fields, "WARC-Record-ID"),
        record_type=lower(header(fields, "WARC-Type")),
        profile=header(fields, "WARC-Profile"),
        url=header(fields, "WARC-Target-URI"),
        captured_at=header(fields, "WARC-Date").try_cast("timestamp_ntz"),
        truncated=~is_complete.eqNullSafe(True),
        status=status,
        headers=_parse_headers(col("http_head")),
        payload=_extract_body(col("http_head"), block),
    )
    return (
        raw_records.select(content.cast("binary").alias("record"))
        .withColumn("warc_head", _extract_header_block(content))
        .withColumn("fields", _parse_headers(col("warc_head")))
        .withColumn(
            "block",
            substring(_extract_body(col("warc_head"), content), 1, content_length),
        )
        .withColumn("http_head", _extract_header_block(block))
        .select(columns)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Reconstruct the full response for each not-modified revisit in the parsed ``records``.

    Each revisit is joined to the latest strictly earlier full response for its canonical URL.
    Returns one row per revisit with ``record_id``, the canonical ``url``, ``captured_at``, that
    response's ``response_id`` and ``response_at``, the ``validator`` compared, and an ``outcome``:

    * ``resolved``: the ETags match or, as a fallback, the ``Last-Modified`` values match.
    * ``unvalidated``: the revisit has no validator, so the response is used without validation.
    * ``validator_mismatch``: the page changed in an intervening capture missing from the input.
    * ``no_earlier_response``, or ``malformed`` if the revisit has no URL or timestamp.

    The first two outcomes include the response's ``status`` and ``payload``, and its ``headers``
    as updated by the revisit; otherwise these columns are null. Ties on response timestamp are
    broken by the greatest ``record_id``. Duplicate revisits are preserved, and responses are
    deduplicated. Null headers and payloads are treated as empty. Other records and columns are
    ignored, and empty input produces an empty result.

    Matching runs on an index without payloads. Only the referenced payloads are then fetched,
    and they are shuffled once.
    """
    is_response = (col("record_type") == "response") & col("status").isin(
        *FULL_RESPONSE_STATUSES
    )
    is_revisit = (col("record_type") == "revisit") & col("profile").rlike(
        _NOT_MODIFIED_PROFILE_PATTERN
    )
    derived_columns = alias_columns(
        captured_at=col("captured_at").cast("timestamp_ntz"),
        is_full=is_response & ~col("truncated").eqNullSafe(True),
        is_revisit=is_revisit,
        headers=coalesce("headers", array()),
        payload=coalesce(col("payload").cast("binary"), lit(b"")),
        response_id=col("record_id"),
        response_hash=xxhash64("url", "captured_at", "status", "headers"),
    )
    records = records.select("record_id", "url", "status", *derived_columns)
    entry = struct(
        *(
            "record_id",
            "captured_at",
            "headers",
            "is_full",
            "is_revisit",
            *_RESPONSE_KEY,
        ),
        canonicalize_url(col("url")).alias("url"),
    )
    index = scratch_table(
        records.select(expand_with_pushdown_barrier(entry)).filter(
            "is_full OR is_revisit"
        )
    )
    matched = scratch_table(
        _match_revisits(index.filter("is_revisit"), index.filter("is_full"))
    )

    payloads = _get_referenced_payloads(
        records, index.filter("is_full"), matched.dropna(subset="response_hash")
    )
    merged_headers = merge_headers(col("stored_headers"), col("headers"))
    outcome_columns = [
        "record_id",
        "url",
        "captured_at",
        "outcome",
        "validator",
        "response_id",
    ]
    resolved = null_safe_join(
        matched.dropna(subset="response_hash"), payloads, _RESPONSE_KEY
    ).select(
        *outcome_columns,
        "response_at",
        "status",
        merged_headers.alias("headers"),
        "payload",
    )
    unresolved = matched.filter("response_hash IS NULL").select(
        *outcome_columns, "response_at"
    )
    return resolved.unionByName(unresolved, allowMissingColumns=True)


def _cache_validators() -> list[Column]:
    headers = col("headers")
    return alias_columns(
        etag=header(headers, "ETag"), modified=header(headers, "Last-Modified")
    )


def _match_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each revisit with its outcome. ``response_hash`` is null if no response is usable."""
    joined = join_as_of(
        revisits.select(
            "record_id", "url", "captured_at", "headers", *_cache_validators()
        ),
        responses.select("url", "captured_at", *_RESPONSE_KEY, *_cache_validators()),
        ["url"],
        "captured_at",
        strictly_earlier=True,
    )
    etag = col("etag")
    last_modified = col("modified")
    response = col("version")
    # A weak revisit ETag also matches its strong form; a strong ETag must match exactly.
    etag_matches = (etag == response.etag) | (etag == concat(lit("W/"), response.etag))
    use_etag = etag.isNotNull() & (response.etag.isNotNull() | last_modified.isNull())
    validator = when(use_etag, "etag").when(last_modified.isNotNull(), "last-modified")
    outcome = (
        when(col("url").isNull() | col("captured_at").isNull(), MALFORMED)
        .when(response.isNull(), NO_RESPONSE)
        .when(validator.isNull(), UNVALIDATED)
        .when(
            when(use_etag, etag_matches).otherwise(last_modified == response.modified),
            RESOLVED,
        )
        .otherwise(MISMATCH)
    )
    outcome_columns = alias_columns(
        outcome=outcome,
        validator=when(response.isNotNull(), validator),
        response_id=response.response_id,
        response_at=response.captured_at,
        response_hash=when(outcome.isin(RESOLVED, UNVALIDATED), response.response_hash),
    )
    return joined.select("record_id", "url", "captured_at", "headers", *outcome_columns)


def _get_referenced_payloads(
    records: DataFrame, responses: DataFrame, revisits: DataFrame
) -> DataFrame:
    """Return one payload row for each of the ``responses`` referenced by ``revisits``."""
    referenced_keys = broadcast_if_small(revisits.select(_RESPONSE_KEY).distinct())
    response = struct(*_RESPONSE_KEY, "is_full", "status", "payload", "headers")
    full_responses = (
        records.select(expand_with_pushdown_barrier(response))
        .filter("is_full")
        .drop("is_full")
    )
    payloads = null_safe_join(
        full_responses, referenced_keys, _RESPONSE_KEY, "left_semi"
    )
    if not responses.groupBy(_RESPONSE_KEY).count().filter("count > 1").isEmpty():
        payloads = payloads.groupBy(*_RESPONSE_KEY, "status", "headers").agg(
            F.max("payload").alias("payload")
        )
    return payloads.withColumnRenamed("headers", "stored_headers")


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    """Remove hop-by-hop headers, including any listed in a ``Connection`` header."""
    connection_values = F.filter(
        headers, lambda field: _lower_name(field) == "connection"
    ).value
    listed_names = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
    return _drop_headers(headers, concat(lit(list(CONNECTION_HEADERS)), listed_names))


def _drop_headers(headers: Column, lowercase_names: Column) -> Column:
    return let(
        lowercase_names,
        lambda names: F.filter(
            headers, lambda field: ~array_contains(names, _lower_name(field))
        ),
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert ``new_headers`` into ``stored_headers`` by name.

    Hop-by-hop headers are dropped from both, and payload headers are never updated.
    """

    def apply_updates(updates: Column) -> Column:
        updated_names = transform(updates, _lower_name)
        return concat(
            _drop_headers(_drop_hop_by_hop_headers(stored_headers), updated_names),
            updates,
        )

    return let(
        _drop_headers(
            _drop_hop_by_hop_headers(new_headers), lit(list(PAYLOAD_HEADERS))
        ),
        apply_updates,
    )
