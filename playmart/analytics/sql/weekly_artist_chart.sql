-- uses: songplays
WITH weekly AS (
    SELECT date_trunc('week', songplay_timestamp)::date AS week_start, artist_id, count(*) AS plays
    FROM songplays
    GROUP BY ALL
), chart AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist_id) AS place
    FROM weekly
    QUALIFY place <= 40
)
SELECT week_start, place::int AS position, artist_id,
    (SELECT min(name) FROM artists WHERE artist_id = this.artist_id) AS name, plays,
    (SELECT place::int FROM chart
     WHERE artist_id = this.artist_id AND week_start = this.week_start - 7) AS previous_position,
    (SELECT count(*)::int FROM chart
     WHERE artist_id = this.artist_id AND week_start <= this.week_start) AS weeks_on_chart
FROM chart AS this
