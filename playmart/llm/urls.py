"""URL canonicalization (RFC 3986, section 6) using Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from playmart.llm.expressions import let, record

# Capture groups: scheme, host, port, path and query.
_URL_PATTERN = (
    r"\A(?:([A-Za-z][A-Za-z0-9+.-]*+)://|//)?+(?:[^/?#]*@)?"
    r"(\[[0-9A-Fa-f:.]++\]|[^ \t\r\n/?#:]++)(?::0*(\d*+))?+(?=[/?#]|\z)"
    r"([^?#]*+)(?:\?([^#]*+))?"
)

# Characters trimmed from both ends of a URL. WARC 1.0 wraps URLs in angle brackets.
_TRIM_CHARS = " \t\r\n<>"

_DEFAULT_PORTS = ("http:80", "https:443")
_TRACKING_PARAMETER_PATTERN = r"(?i)\A(?:utm_\w+|gclid|fbclid|msclkid)(?:=|\z)"
_UNRESERVED_ESCAPE_PATTERN = r"(?i)\A(?:2[DE]|3\d|[46][1-9A-F]|[57][\dA]|5F|7E)"


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_token(token: Column, index: Column) -> Column:
        hex_code = substring(token, 1, 2)
        rest = substr(token, lit(3))
        return (
            when(index == 0, token)
            .when(
                token.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(
                token.rlike(r"\A\p{XDigit}{2}"), concat(lit("%"), upper(hex_code), rest)
            )
            .otherwise(concat(lit("%"), token))
        )

    def normalize(value: Column) -> Column:
        tokens = transform(split(value, "%"), normalize_token)
        return when(value.contains("%"), array_join(tokens, "")).otherwise(value)

    return let(text, normalize)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve dot segments right to left, with each ``..`` removing the next remaining segment."""

    def fold_segment(acc: Column, segment: Column) -> Column:
        prepended = acc.withField("tail", concat(lit("/"), segment, acc.tail))
        return (
            when(segment == "..", acc.withField("owed", acc.owed + 1))
            .when(acc.owed > 0, acc.withField("owed", acc.owed - 1))
            .otherwise(prepended)
        )

    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    without_single_dots = regexp_replace(terminated_path, r"/\.(?=/)", "")
    segments = reverse(split(substr(without_single_dots, lit(2)), "/"))
    resolved = aggregate(segments, record(tail=lit(""), owed=lit(0)), fold_segment).tail
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def parse_url_parts(url: Column) -> Column:
    """Parse a URL into its canonical ``scheme``, ``host``, ``port``, ``path`` and ``query``.

    The scheme and host are lowercased, and the scheme defaults to ``http``. User info, the
    fragment, dot segments and tracking parameters are removed, and the remaining parameters are
    sorted. Returns null if the URL has no host.
    """

    def extract_parts(url: Column) -> Column:
        scheme, host, port, path, query = (
            regexp_extract(url, _URL_PATTERN, n) for n in range(1, 6)
        )
        parameters = F.filter(
            split(_normalize_percent_encoding(query), "&"),
            lambda parameter: (parameter != "")
            & ~parameter.rlike(_TRACKING_PARAMETER_PATTERN),
        )
        return record(
            scheme=regexp_replace(lower(scheme), r"\A\z", "http"),
            host=rtrim(lower(_normalize_percent_encoding(host)), lit(".")),
            port=port,
            path=let(_normalize_percent_encoding(path), _remove_dot_segments),
            query=array_join(sort_array(parameters), "&"),
        )

    parsed = let(trim(url, lit(_TRIM_CHARS)), extract_parts)
    return let(parsed, lambda parts: when(parts.host != "", parts))


def canonicalize_url(url: Column) -> Column:
    """Build the canonical URL string from ``parse_url_parts``, omitting a default port."""

    def format_url(parts: Column) -> Column:
        is_default_port = concat_ws(":", parts.scheme, parts.port).isin(*_DEFAULT_PORTS)
        port = when((parts.port != "") & ~is_default_port, concat(lit(":"), parts.port))
        query = when(parts.query != "", concat(lit("?"), parts.query))
        suffix = concat_ws("", port, parts.path, query)
        return concat(parts.scheme, lit("://"), parts.host, suffix)

    return let(parse_url_parts(url), format_url)
