"""Publish the star schema to the Spark catalog so that any session can query it with SQL.

Each table is exposed as a view of its declared columns over an external table whose partitions
are exactly the active folders. Republishing registers the current folders in a new external table
and then repoints the view. No data is copied. The views last as long as the catalog does:
permanently with a metastore, and otherwise until the application ends.
"""

import re
import uuid

from playmart.plans import incremental
from playmart.warehouse.store import LOAD_COLUMN, PartitionFolder, Warehouse
from playmart.warehouse.tables import DATED_USERS, STAR_TABLES, USERS, Table


def publish(warehouse: Warehouse, database: str) -> None:
    """Publish the current snapshot of the five star schema tables as views in ``database``.

    The views serve that snapshot until the next call, so call this after each run and before
    removing unused folders.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"a database name holds only letters, digits and '_': {database!r}"
        )
    if warehouse.is_behind(USERS):
        incremental.write_users(warehouse, warehouse.read(DATED_USERS))
    location = _quote_sql_string(f"{warehouse.location}/_catalog")
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    for table in STAR_TABLES:
        _publish_table(warehouse, table, database)


def _publish_table(warehouse: Warehouse, table: Table, database: str) -> None:
    sql = warehouse.spark.sql
    prefix = f"{table.name}_folders_"
    old_tables = sql(f"SHOW TABLES IN {database} LIKE '{prefix}*'").collect()
    external_table = f"{database}.{prefix}{uuid.uuid4().hex}"
    period_ddl = f"{table.partitioned_by.name} DATE, " if table.partitioned_by else ""
    warehouse.claim(table)
    sql(
        f"CREATE TABLE {external_table} ({table.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({period_ddl}{LOAD_COLUMN} STRING) LOCATION {_quote_sql_string(warehouse.path(table))}"
    )
    if partitions := " ".join(
        _partition(table, folder) for folder in warehouse.folders(table)
    ):
        sql(f"ALTER TABLE {external_table} ADD {partitions}")
    columns = ", ".join(table.columns)
    sql(
        f"CREATE OR REPLACE VIEW {database}.{table.name} AS SELECT {columns} FROM {external_table}"
    )
    for old_table in old_tables:
        if re.fullmatch(f"{prefix}[0-9a-f]{{32}}", old_table.tableName):
            # The table is external, so this drops only the catalog entry, not the data files.
            sql(f"DROP TABLE {database}.{old_table.tableName}")


def _partition(table: Table, folder: PartitionFolder) -> str:
    period_spec = (
        f"{table.partitioned_by.name} = '{folder.period}', "
        if table.partitioned_by
        else ""
    )
    return f"PARTITION ({period_spec}{LOAD_COLUMN} = '{folder.name}')"


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
