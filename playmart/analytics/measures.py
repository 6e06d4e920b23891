"""Shared aggregate and date expressions for reports on the songplays fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from playmart.functions import times


def plays() -> Column:
    return count("*").alias("plays")


def sum_plays() -> Column:
    return F.sum("plays").alias("plays")


def listeners() -> Column:
    return count_distinct("user_id").alias("listeners")


def play_date() -> Column:
    return to_date("songplay_timestamp").alias("play_date")


def week_start() -> Column:
    return times.week_start("songplay_timestamp").alias("week_start")


def month_start() -> Column:
    return times.month_start("songplay_timestamp").alias("month_start")
