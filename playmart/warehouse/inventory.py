"""Statistics, schema and file layout reports for warehouse tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    posexplode,
    regexp_extract,
)

from playmart.operators.joins import alias_columns, union_all
from playmart.session import run_in_parallel
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import Table


def row_counts(
    warehouse: Warehouse, tables: Sequence[Table], count_col: str = "row_count"
) -> DataFrame:
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias(count_col)
        )
        for table in tables
    )


def table_statistics(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Count the rows, distinct keys and null values in each table."""

    def compute_statistics(table: Table) -> DataFrame:
        nulls_per_row = sum(col(name).isNull().cast("bigint") for name in table.columns)
        return warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.key).alias("distinct_keys"),
            coalesce(F.sum(nulls_per_row), lit(0)).alias("null_cells"),
        )

    return union_all(map(compute_statistics, tables))


def describe_columns(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return one row per column in each table's Parquet schema, with the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        sample_folder = next(
            (folder.within(table) for folder in warehouse.folders(table)), ""
        )
        dtypes = warehouse.spark.read.parquet(
            f"{warehouse.path(table)}/{sample_folder}"
        ).dtypes
        columns = posexplode(lit([list(column) for column in dtypes]))
        return (
            row_counts(warehouse, [table])
            .select("*", columns)
            .selectExpr(
                "table_name",
                "pos + 1 AS column_no",
                "col[0] AS column_name",
                "col[1] AS data_type",
                "row_count",
            )
        )

    return union_all(
        run_in_parallel(
            warehouse.spark, *(partial(describe_table, table) for table in tables)
        )
    )


def describe_file_layout(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each data file's row count and, for sorted tables, its min and max key.

    Queries that filter on the key can skip files whose range does not contain it.
    """
    sort_key = table.sorted_by
    key_bounds = (
        alias_columns(first_key=F.min(sort_key), last_key=F.max(sort_key))
        if sort_key
        else []
    )
    file_number = regexp_extract(input_file_name(), r"/part-(\d+)-[^/]*$", 1).cast(
        "int"
    )
    df = warehouse.read_with_folders(table).withColumn("file_no", file_number)
    file_columns = [name for name in df.columns if name not in table.columns]
    return df.groupBy(file_columns).agg(count("*").alias("row_count"), *key_bounds)
