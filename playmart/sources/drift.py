"""Detect schema drift in a feed that a load would silently ignore."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count_if,
    explode,
    from_json,
    lit,
    map_entries,
    posexplode_outer,
    regexp_replace,
    transform,
    translate,
    when,
    zeroifnull,
)

from playmart.functions.json_values import STRING_PATTERN
from playmart.operators.joins import null_safe_join, alias_columns, union_all
from playmart.session import scratch_table
from playmart.sources.json_records import Feed, parse_objects

VALUE_TYPES = ("null", "text", "number", "other")


def _parse_json_entries(body: Column) -> Column:
    """Return one ``key``/``value`` entry per distinct top-level key, with string values emptied.

    The parser returns every value as a string. Once the JSON strings are emptied, the first
    character of a value identifies its type.
    """
    masked = regexp_replace(
        body, rf'({STRING_PATTERN}\s*+:)|(?=(")){STRING_PATTERN}', "$1$2$2"
    )
    parsed = map_entries(from_json(masked, "map<string,string>"))

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: array_position(entries.key, entry.key) == i + 1
        )

    return transform(array(parsed), deduplicate_keys)[0]


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def report_schema_drift(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per delivery and top-level ``json_key``, observed or expected by ``feed``.

    The ``status`` is ``expected``, ``wrong_case`` or ``unknown``. ``records`` counts the delivery's
    JSON objects, and ``present`` counts those containing the key, with a breakdown by value type.
    """
    value = col("entry.value")
    value_type = (
        when(value.isNull(), "null")
        .when(value == "", "text")
        .when(value.rlike(r"\A[{\[tf]"), "other")
        .otherwise("number")
    )
    count_cols = [f"{name}_values" for name in VALUE_TYPES]
    observed_df = scratch_table(
        parse_objects(records.select("delivery_date", "body"), feed)
        .select(
            "delivery_date",
            posexplode_outer(_parse_json_entries(col("body"))).alias("n", "entry"),
        )
        .groupBy("delivery_date", col("entry.key").alias("json_key"))
        .agg(
            count_if(zeroifnull("n") == 0).alias("first_entries"),
            *(
                count_if(value_type == name).alias(f"{name}_values")
                for name in VALUE_TYPES
            ),
        )
    )
    deliveries = observed_df.groupBy("delivery_date").agg(
        F.sum("first_entries").alias("records")
    )
    key = col("json_key")
    expected_keys = lit(feed.keys).cast("array<string>")
    expected_df = deliveries.select(
        "delivery_date", explode(expected_keys).alias("json_key")
    )
    counts = (
        union_all([observed_df.filter(key.isNotNull()), expected_df])
        .groupBy("delivery_date", "json_key")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )
    matches_any_case = array_contains(
        transform(expected_keys, _ascii_lower), _ascii_lower(key)
    )
    status = (
        when(array_contains(expected_keys, key), "expected")
        .when(matches_any_case, "wrong_case")
        .otherwise("unknown")
    )
    summary = alias_columns(
        status=status, records=col("records"), present=sum(map(col, count_cols))
    )
    return null_safe_join(counts, deliveries, ["delivery_date"]).select(
        lit(feed.source).alias("source"), "delivery_date", key, *summary, *count_cols
    )
