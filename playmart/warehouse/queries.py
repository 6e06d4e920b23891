"""Run the table write strategies on archived data, using a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import star
from playmart.sources.archive import Archive, split_deliveries
from playmart.warehouse import inventory
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGS, STAGING_SONGS, Table


def _layout(table: Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.append(table, df)
    return inventory.describe_file_layout(warehouse, table)


def appended_song_loads(
    spark: SparkSession, folder: str, cutoff: str = "2019-01-01"
) -> DataFrame:
    """Stage the song records in two appends and return each stored row with its load name."""
    earlier, later = split_deliveries(Archive(spark, folder).song_records, cutoff)
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_SONGS, earlier, "earlier")
    warehouse.append(STAGING_SONGS, later, "later")
    return warehouse.read_with_folders(STAGING_SONGS)


def sorted_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the songs range-partitioned and sorted by key, and return each file's key range."""
    return _layout(SONGS, star.songs(Archive(spark, folder).song_records))


def even_staging_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the song records in evenly sized files despite input skew; return rows per file."""
    return _layout(STAGING_SONGS, Archive(spark, folder).song_records)
