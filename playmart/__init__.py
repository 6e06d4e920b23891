"""A song-play warehouse on Spark: JSON ingestion, a star schema, audits and listening analytics."""
