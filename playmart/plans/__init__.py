"""Jobs that load the staging tables, build the star schema and keep it up to date."""
