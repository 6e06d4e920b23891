"""License detection by canonical digest.

Copies of a license vary in case, punctuation, line breaks, list markers, copyright lines and
spelling. After canonicalization they are identical, so a hash join on the digest identifies them.
Matching is exact: any other change, such as an added clause, produces a different digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    col,
    concat,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    when,
)

from playmart.llm.expressions import let, find_all_matches, sanitize_text
from playmart.operators.dimensions import broadcast_if_small

# Equivalent spellings in license text, based on the SPDX matching guidelines.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_TERM_PATTERN = r"[\p{L}\p{N}]+|&"
_COMMENT_PREFIX_PATTERN = r"\A[^\p{L}\p{N}(©]*+"

# A wrapped prose line can also start with "copyright"; these next words identify it as prose.
_COPYRIGHT_PROSE_PATTERN = (
    "notices?|holders?|owners?|laws?|licen[cs]e|interest|statements?|and|or|in|is|on"
)
_COPYRIGHT_LINE_PATTERN = (
    rf"{_COMMENT_PREFIX_PATTERN}(?:portions\s+)?"
    rf"(?:©|\(c\)\s*(?:\d{{4}}|copyright)|copyright(?:[(©:]|\s++(?!&|(?:{_COPYRIGHT_PROSE_PATTERN})\b)\S))"
)
_LIST_MARKER_PATTERN = (
    rf"{_COMMENT_PREFIX_PATTERN}\(?(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)]\s"
)

# On its own line, this is part of the copyright statement rather than the license below it.
_RIGHTS_RESERVED = "allrightsreserved"


def _canonicalize_line(line: Column) -> Column:
    spelling_map = map_from_arrays(
        lit([*EQUIVALENT_WORDS]), lit([*EQUIVALENT_WORDS.values()])
    )
    terms = transform(
        find_all_matches(regexp_replace(line, _LIST_MARKER_PATTERN, ""), _TERM_PATTERN),
        lambda term: when(term.isin(*EQUIVALENT_WORDS), spelling_map[term]).otherwise(
            term
        ),
    )
    return when(line.rlike(_COPYRIGHT_LINE_PATTERN), "").otherwise(
        array_join(terms, "")
    )


def _canonicalize_lines(text: Column) -> Column:
    # Replace as a substring to also cover longer words, such as "licencee" and "sublicences".
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return transform(split(normalized, r"\r\n?|\n"), _canonicalize_line)


def _join_canonical_lines(lines: Column) -> Column:
    body = array_join(array_remove(lines, _RIGHTS_RESERVED), "")
    return let(body, lambda text: when(text != "", text).otherwise(array_max(lines)))


def _digest(canonical_text: Column) -> Column:
    return when(canonical_text != "", sha2(canonical_text, 256))


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of the text's canonical form, or null if that form is empty."""
    return let(
        let(_canonicalize_lines(sanitize_text(text)), _join_canonical_lines), _digest
    )


def compute_license_digests(known_licenses: DataFrame) -> DataFrame:
    """Return one row per canonical ``digest``, with its minimum ``license_id``."""
    digests = known_licenses.select(
        canonical_digest(col("text")).alias("digest"), "license_id"
    )
    return digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Match each document's full ``text`` and individual lines against known licenses.

    ``known_licenses`` has ``license_id`` and ``text``; see ``license_catalog``. Each row of
    ``docs`` yields a row with its ``doc_id``, ``line_no`` 0, its ``digest`` and the matching
    ``license_id``, or null. Each line that is a complete notice adds a row with its one-based
    ``line_no``. The corpus is scanned once, with no shuffle if the license digests are small
    enough to broadcast.

    Null or empty text has a null digest and never matches. Duplicate rows and null ``doc_id``
    values are preserved, other columns are ignored, and empty input yields an empty result. If two
    licenses have the same text, the minimum id is reported.
    """
    digests = let(
        _canonicalize_lines(sanitize_text()),
        lambda lines: transform(
            concat(array(_join_canonical_lines(lines)), lines), _digest
        ),
    )
    return (
        docs.select("doc_id", posexplode(digests).alias("line_no", "digest"))
        .join(
            broadcast_if_small(compute_license_digests(known_licenses)),
            "digest",
            "left",
        )
        .filter((col("line_no") == 0) | col("license_id").isNotNull())
        .select("doc_id", "line_no", "digest", "license_id")
    )
