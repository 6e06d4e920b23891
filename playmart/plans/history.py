"""History the star schema omits: catalog and subscription versions, and redelivered events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, struct

from playmart.functions.nulls import all_not_null
from playmart.functions.times import hour_start
from playmart.operators.dimensions import join_dimensions
from playmart.operators.joins import null_safe_join
from playmart.operators.ordered import with_next, with_previous, with_running_totals
from playmart.plans import star
from playmart.plans.incremental import deduplicate_songs
from playmart.session import materialize, scratch_table
from playmart.warehouse.tables import (
    ARTISTS,
    BIGINT,
    DATE,
    INT,
    STAGING_EVENTS,
    STRING,
    TIMESTAMP,
    Table,
    schema,
)

LEVEL_HISTORY = Table(
    "user_level_history",
    schema(
        userid=BIGINT,
        version=INT,
        level=STRING,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
    sorted_by="userid",
)
CLEAN_EVENTS = Table(
    "clean_events",
    STAGING_EVENTS.with_columns(first_delivery=DATE, copies=BIGINT).schema,
)


def build_artist_history(song_records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the artists dimension, versioned by delivery date.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null while the row is current.
    The window functions run on one pre-aggregated row per artist and delivery date.
    """
    credits = star.extract_artist_credits(song_records, "delivery_date")
    window = Window.partitionBy("artist_id").orderBy("delivery_date")
    previous_max = F.max("best").over(window.rowsBetween(Window.unboundedPreceding, -1))
    validity_ranges = (
        credits.groupBy("artist_id", "delivery_date")
        .agg(F.max(struct("year", "duration")).alias("best"))
        .withColumn("takes_lead", previous_max.isNull() | (col("best") > previous_max))
        .filter("takes_lead")
        .select(
            "artist_id", "best.*", lead("delivery_date").over(window).alias("valid_to")
        )
    )
    first_deliveries = (
        credits.filter(all_not_null("duration"))
        .groupBy(*ARTISTS.columns, "year", "duration")
        .agg(F.min("delivery_date").alias("valid_from"))
    )
    return (
        null_safe_join(
            first_deliveries, validity_ranges, ["artist_id", "year", "duration"]
        )
        .filter(col("valid_to").isNull() | (col("valid_from") < col("valid_to")))
        .select(*ARTISTS.columns, "valid_from", "valid_to")
    )


def songplays_as_of_delivery(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Resolve each play against the catalog as of the play's delivery date.

    A single point-in-time join on validity ranges avoids a rebuild for every day.
    """
    versions = scratch_table(build_artist_history(song_records))
    matched = join_dimensions(
        star.plays(events, "userid", "ts"),
        star.artist_lookup(versions, "valid_from", "valid_to"),
        star.song_lookup(deduplicate_songs(song_records), "first_delivery"),
    )
    delivery_date = col("delivery_date")
    valid_matches = matched.filter(
        (delivery_date >= col("valid_from"))
        & (col("valid_to").isNull() | (delivery_date < col("valid_to")))
        & (delivery_date >= col("first_delivery"))
    )
    return star.select_fact_columns(valid_matches, "delivery_date").filter(
        star.is_complete_fact()
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build each user's subscription history as versioned, contiguous, non-overlapping periods.

    If several levels share a timestamp, the maximum is used.
    """
    levels = (
        star.plays(events, "userid", "ts", "level")
        .groupBy("userid", "ts")
        .agg(F.max("level").alias("level"))
    )
    lagged = with_previous(levels, ["userid"], "ts", ["level"])
    changes = lagged.filter(~col("level").eqNullSafe(col("previous_level")))
    versions = with_running_totals(
        materialize(changes.select(levels.columns)),
        ["userid"],
        hour_start("ts"),
        ["ts"],
        version=lit(1),
    )
    return with_next(versions, ["userid"], "ts").select(
        "userid",
        col("version").cast("int"),
        "level",
        col("ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return each distinct event with its first delivery date and occurrence count."""
    return events.groupBy(STAGING_EVENTS.columns).agg(
        F.min("delivery_date").alias("first_delivery"), count("*").alias("copies")
    )
