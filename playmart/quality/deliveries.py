"""Data quality checks for staged deliveries: column profiles, late arrivals and missing rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lead,
    length,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructField

from playmart.functions.nulls import all_not_null
from playmart.functions.numeric import sum_where
from playmart.session import ensure_parallelism
from playmart.warehouse.tables import STRING


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute per-column null and exact distinct counts, plus string empty counts and max lengths.

    All columns are profiled in one scan. They are unpivoted into narrow rows with one value column
    per data type, so values are compared in their native type and pre-aggregated before shuffling.
    """
    fields = df.schema.fields
    value_cols = {
        field.dataType: f"{field.dataType.typeName()}_value" for field in fields
    }
    value_cols.setdefault(STRING, "string_value")
    typed_nulls = {
        name: lit(None).cast(dtype).alias(name) for dtype, name in value_cols.items()
    }

    def build_value_struct(i: int, field: StructField) -> Column:
        value_col = value_cols[field.dataType]
        struct_fields = typed_nulls | {value_col: col(field.name).alias(value_col)}
        return struct(lit(i).alias("column_no"), *struct_fields.values())

    unpivoted = inline(
        array([build_value_struct(i, field) for i, field in enumerate(fields)])
    )
    counts = (
        ensure_parallelism(df)
        .select(unpivoted)
        .groupBy("column_no", *value_cols.values())
        .count()
    )
    # Add a zero-count null per column so that an empty table's columns still appear in the report.
    placeholders = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) AS column_no", "0L AS count"
    )

    string_value = col(value_cols[STRING])
    is_null = coalesce(
        *(when(col(name).isNotNull(), 1) for name in value_cols.values())
    ).isNull()
    is_string = lit([field.dataType == STRING for field in fields])[col("column_no")]
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            lit(table_name).alias("table_name"),
            lit(df.columns)[col("column_no")].alias("column_name"),
            F.sum("count").alias("row_count"),
            sum_where(is_null, "count").alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(is_string, sum_where(string_value == "", "count")).alias(
                "empty_count"
            ),
            F.max(length(string_value)).alias("max_length"),
        )
        .drop("column_no")
    )


def measure_lateness(events: DataFrame) -> DataFrame:
    """Compute each event date's cumulative completeness by days late, to help set a watermark."""
    arrivals = (
        events.filter(all_not_null("ts"))
        .groupBy(
            to_date("ts").alias("event_date"),
            datediff("delivery_date", to_date("ts")).alias("days_late"),
        )
        .agg(count("*").alias("events"))
    )
    date_window = Window.partitionBy("event_date")
    running_total = F.sum("events").over(date_window.orderBy("days_late"))
    return arrivals.withColumn(
        "complete_share", running_total / F.sum("events").over(date_window)
    )


def session_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each session's request sequence numbers, which suggest lost rows.

    Sequence numbers are 16-bit and deduplicated first, so no window partition exceeds 65,536 rows.
    """
    session_keys = ["userid", "sessionid"]
    items = (
        events.filter(all_not_null(*session_keys, "iteminsession"))
        .select(*session_keys, col("iteminsession").cast("int").alias("item"))
        .distinct()
    )
    next_item = lead("item").over(Window.partitionBy(session_keys).orderBy("item"))
    return (
        items.select(
            *session_keys,
            (col("item") + 1).alias("first_missing"),
            (next_item - 1).alias("last_missing"),
        )
        .withColumn("missing_items", col("last_missing") - col("first_missing") + 1)
        .filter("missing_items > 0")
    )
