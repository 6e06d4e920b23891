"""Audits of the star schema's declared but unenforced constraints."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from playmart.functions.nulls import all_not_null
from playmart.functions.numeric import sum_where
from playmart.operators.dimensions import summarize_unmatched
from playmart.operators.joins import (
    null_safe_join,
    alias_columns,
    union_all,
    with_group_aggregates,
)
from playmart.plans.star import Star
from playmart.session import in_even_tasks, run_in_parallel, materialize
from playmart.warehouse.tables import (
    ARTISTS,
    DIMENSIONS,
    FOREIGN_KEYS,
    REQUIRED_FACT_COLUMNS,
    SONGS,
    USERS,
    ForeignKey,
    Table,
)

VALUES_PER_TASK = 1_000_000


def count_rows_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Count rows per ``key``, highest first. A null key counts as 0; above 1 means duplicates."""
    count_col = f"num_{key}s"
    return (
        rows.groupBy(key).agg(count(key).alias(count_col)).orderBy(desc(count_col), key)
    )


def summarize_keys(star: Star) -> DataFrame:
    """Count each dimension's distinct keys, duplicate keys, and rows beyond one per key."""

    def summarize_table(table: Table) -> DataFrame:
        counts = star[table].dropna(subset=table.key).groupBy(table.key).count()
        return counts.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("distinct_keys"),
            count_if(col("count") > 1).alias("repeated_keys"),
            coalesce(F.sum(col("count") - 1), lit(0)).alias("surplus_rows"),
        )

    return union_all(map(summarize_table, DIMENSIONS))


def repeated_keys(star: Star) -> DataFrame:
    """Return all duplicate dimension keys, ordered by descending row count."""

    def find_duplicate_keys(table: Table) -> DataFrame:
        counts = star[table].groupBy(table.key).agg(count(table.key).alias("key_rows"))
        id_cols = alias_columns(
            table_name=lit(table.name), key_value=col(table.key).cast("string")
        )
        return counts.filter("key_rows > 1").select(*id_cols, "key_rows")

    duplicates = materialize(union_all(map(find_duplicate_keys, DIMENSIONS)))
    return duplicates.orderBy(desc("key_rows"), "table_name", "key_value")


def audit_not_null(
    candidates: DataFrame, required: Sequence[str] = REQUIRED_FACT_COLUMNS
) -> DataFrame:
    """Count nulls per required column, along with total rows and rows that would be rejected."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("null_rows"),
        )
        for name in required
    ]
    return candidates.agg(
        array(null_counts).alias("per_column"),
        count("*").alias("candidate_rows"),
        count_if(~all_not_null(*required)).alias("refused_rows"),
    ).select(inline("per_column"), "candidate_rows", "refused_rows")


def _select_foreign_key_columns(
    star: Star, fks: Sequence[ForeignKey]
) -> dict[Table, DataFrame]:
    """Select each table's ``fks`` columns, with up to about ``VALUES_PER_TASK`` values per task."""
    columns = defaultdict(set)
    for fk in fks:
        columns[fk.child].add(fk.column)
        columns[fk.parent].add(fk.parent.key)
    key_dfs = [
        star.key_columns(table, *sorted(names)) for table, names in columns.items()
    ]
    jobs = (
        partial(in_even_tasks, df, VALUES_PER_TASK // len(df.columns)) for df in key_dfs
    )
    return dict(zip(columns, run_in_parallel(key_dfs[0].sparkSession, *jobs)))


def _count_references(star: Star, fks: Sequence[ForeignKey]) -> DataFrame:
    """Count child rows (``uses``) and ``parents`` per foreign key (``link``) and ``value``.

    A single aggregation counts child and parent values for all foreign keys, so each child table
    is scanned once and no join is needed. Values are cast to string only after counting.
    Each task holds one count per distinct value, and play timestamps are nearly unique.
    """
    key_dfs = _select_foreign_key_columns(star, fks)
    key_types = [fk.parent.schema[fk.parent.key].dataType.simpleString() for fk in fks]

    def build_key_struct(i: int, column: str) -> Column:
        fields = {dtype: lit(None).cast(dtype) for dtype in key_types} | {
            key_types[i]: col(column)
        }
        return struct(alias_columns(link=lit(i), **fields))

    def unpivot_keys(
        table: Table, columns: dict[int, str], is_child: bool
    ) -> DataFrame:
        key_structs = array(
            [build_key_struct(i, column) for i, column in columns.items()]
        )
        return key_dfs[table].select(
            inline(key_structs), lit(is_child).alias("is_child")
        )

    child_keys = [
        unpivot_keys(
            child, {i: fk.column for i, fk in enumerate(fks) if fk.child == child}, True
        )
        for child in dict.fromkeys(fk.child for fk in fks)
    ]
    parent_keys = [
        unpivot_keys(fk.parent, {i: fk.parent.key}, False) for i, fk in enumerate(fks)
    ]
    value_cols = list(dict.fromkeys(key_types))
    return (
        union_all(child_keys + parent_keys)
        .dropna("all", subset=value_cols)
        .groupBy("link", *value_cols)
        .agg(
            count_if("is_child").alias("uses"),
            count_if(~col("is_child")).alias("parents"),
        )
        .withColumn(
            "value", coalesce(*(col(name).cast("string") for name in value_cols))
        )
        .drop(*value_cols)
    )


def _foreign_key_table_names(fks: Sequence[ForeignKey]) -> list[Column]:
    return alias_columns(
        child_table=lit([fk.child.name for fk in fks])[col("link")],
        parent_table=lit([fk.parent.name for fk in fks])[col("link")],
    )


def foreign_keys(star: Star, fks: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Count the child rows with no parent or multiple parents, per foreign key."""
    references = _count_references(star, fks)
    # Add a zero-count row per foreign key so that empty tables still appear in the report.
    placeholders = references.sparkSession.range(len(fks), numPartitions=1).selectExpr(
        "int(id) AS link", "0L AS uses", "1L AS parents"
    )
    return (
        union_all([references, placeholders])
        .groupBy("link")
        .agg(
            *_foreign_key_table_names(fks),
            F.sum("uses").alias("checked_rows"),
            sum_where(col("parents") == 0, "uses").alias("orphan_rows"),
            count_if(col("parents") == 0).alias("orphan_keys"),
            sum_where(col("parents") > 1, "uses").alias("ambiguous_rows"),
        )
        .drop("link")
    )


def orphans(star: Star, fks: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """Return foreign key values missing from their dimension, with their child row counts."""
    return (
        _count_references(star, fks)
        .filter("parents = 0")
        .select(
            *_foreign_key_table_names(fks),
            *alias_columns(key_value=col("value"), child_rows=col("uses")),
        )
    )


def key_conflicts(
    star: Star, tables: Sequence[Table] = (USERS, SONGS, ARTISTS)
) -> DataFrame:
    """Find the columns with conflicting values for each duplicate key. Null counts as a value."""

    def unpivot_duplicates(table: Table) -> DataFrame:
        keyed_rows = star[table].dropna(subset=table.key)
        with_counts = with_group_aggregates(
            keyed_rows, [table.key], key_rows=count("*")
        )
        attributes = [name for name in table.columns if name != table.key]
        duplicates = with_counts.filter("key_rows > 1").select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("key_value"),
            "key_rows",
            *(col(name).cast("string") for name in attributes),
        )
        id_cols = ["table_name", "key_value", "key_rows"]
        return duplicates.unpivot(id_cols, attributes, "column_name", "value")

    return (
        union_all(map(unpivot_duplicates, tables))
        .distinct()
        .groupBy("table_name", "key_value", "column_name", "key_rows")
        .agg(count("*").alias("distinct_values"))
        .filter("distinct_values > 1")
    )


def song_artist_mismatches(star: Star) -> DataFrame:
    """Find (song, artist) pairs in the fact table that have no match in the songs dimension."""
    join_keys = ["song_id", "artist_id"]
    counts = alias_columns(plays=count("*"), listeners=count_distinct("user_id"))
    unmatched = summarize_unmatched(
        star.songplays,
        star.songs.select(join_keys),
        lambda fact: fact.groupBy(join_keys).agg(*counts),
    )
    song_artists = star.songs.groupBy("song_id").agg(
        F.min("artist_id").alias("catalog_artist_id")
    )
    return null_safe_join(unmatched, song_artists, ["song_id"], "left").select(
        *join_keys, "catalog_artist_id", "plays", "listeners"
    )
