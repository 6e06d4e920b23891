"""A plain SQL overview of a published star schema, referencing its tables by catalog name."""

from pyspark.sql import DataFrame, SparkSession

OVERVIEW_SQL = """
SELECT 'song_titles_on_day' AS report, title AS item, CAST(NULL AS TIMESTAMP_NTZ) AS start_time,
    count(*) AS n
FROM songplays JOIN songs USING (song_id)
WHERE songplay_timestamp >= CAST(:first AS TIMESTAMP_NTZ)
    AND songplay_timestamp < CAST(:beyond AS TIMESTAMP_NTZ)
GROUP BY title
UNION ALL SELECT 'audit_song_ids', song_id, NULL, count(song_id) FROM songs GROUP BY ALL
UNION ALL SELECT 'audit_artist_ids', artist_id, NULL, count(artist_id) FROM artists GROUP BY ALL
UNION ALL SELECT 'audit_user_ids', user_id, NULL, count(user_id) FROM users GROUP BY ALL
UNION ALL SELECT 'audit_start_times', NULL, start_time, count(start_time) FROM times GROUP BY ALL
UNION ALL SELECT 'row_counts', 'songplays', NULL, count(*) FROM songplays
UNION ALL SELECT 'row_counts', 'users', NULL, count(*) FROM users
UNION ALL SELECT 'row_counts', 'songs', NULL, count(*) FROM songs
UNION ALL SELECT 'row_counts', 'artists', NULL, count(*) FROM artists
UNION ALL SELECT 'row_counts', 'times', NULL, count(*) FROM times
"""


def build_overview_report(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Count plays per title in ``[start, end)``, rows per key, and rows per table.

    Table names resolve against the session's current database.
    """
    return spark.sql(OVERVIEW_SQL, args={"first": start, "beyond": end})
