"""Text normalization for names and titles, and user agent parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

# Spark bundles ICU for collations, but has no built-in Unicode normalization function.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_text(text: Column) -> Column:
    """Normalize to Unicode NFC, lowercase, collapse repeated spaces and trim."""
    nfc_text = java_method(lit(_NORMALIZER), lit("compose"), text, lit(False))
    has_non_ascii = octet_length(text) > length(text)
    lowercased = lower(when(has_non_ascii, nfc_text).otherwise(text))
    return trim(regexp_replace(lowercased, " +", " "))


def parse_user_agent(user_agent: Column) -> dict[str, Column]:
    """Extract client, version and device from e.g. ``Client/5.8 (System 6; phone) Engine/425``."""
    unquoted = replace(user_agent, lit('"'))

    def extract_first_match(pattern: str) -> Column:
        return get(regexp_extract_all(unquoted, lit(pattern), 1), 0)

    return {
        "client": extract_first_match(r"\A([^/]*+)/"),
        "client_version": extract_first_match(r"\A[^/]*+/([^ ]*+)"),
        "device": extract_first_match(r"(?s)\A(?>.*?; )([^)]*+)\)"),
    }
