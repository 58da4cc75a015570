"""Cascading deletes of students, cohorts and modules that preserve referential integrity."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.operators.constraints import RULES, foreign_keys
from studytide.operators.joins import Lookup
from studytide.session import run_concurrently, map_concurrently, create_small_df
from studytide.sources.warehouse import TableSource, Warehouse

# Child tables are written before their parents, so an interrupted delete leaves no orphaned rows.
DELETE_STEPS = (
    ("lms_events", "weekly_features", "predictions", "alerts"),
    ("students", "modules"),
    ("cohorts",),
)


class _DeleteCounts(NamedTuple):
    table_name: str
    rows_before: int
    rows_deleted: int
    rows_nulled: int
    rows_after: int


def delete_cascading(
    source: TableSource, delete_keys: Mapping[str, DataFrame], target: Warehouse
) -> DataFrame:
    """Write all seven tables to ``target`` with the deletes applied, and return row counts per table.

    ``delete_keys`` maps table names to DataFrames of keys to delete. Deletes cascade through required
    foreign keys; optional foreign keys are set to null. ``target`` may be the same as ``source``. No other
    values change. Rejected rows for the deleted students are also purged.
    """
    if unknown_tables := set(delete_keys) - set(RULES):
        raise ValueError(f"Cannot delete from {sorted(unknown_tables)}.")

    def find_existing_keys(table_name: str) -> Lookup:
        keys = list(target.table(table_name).keys)
        return Lookup(
            source[table_name]
            .select(*keys)
            .join(delete_keys[table_name].select(*keys).distinct(), keys),
            keys,
        )

    def rewrite_table(table_name: str) -> _DeleteCounts:
        return _apply_deletes(source[table_name], table_name, delete_lookups, target)

    spark = target.spark
    delete_lookups = map_concurrently(spark, find_existing_keys, delete_keys)
    if "students" in delete_keys:
        _purge_rejects(
            target,
            Lookup(
                delete_keys["students"].select("student_id").distinct(), ["student_id"]
            ),
        )
    table_counts = [
        counts
        for step in DELETE_STEPS
        for counts in map_concurrently(spark, rewrite_table, step).values()
    ]
    counts_ddl = ", ".join(f"{name} bigint" for name in _DeleteCounts._fields[1:])
    return create_small_df(spark, table_counts, f"table_name string, {counts_ddl}")


def _purge_rejects(warehouse: Warehouse, deleted_students: Lookup) -> None:
    for rejects_table in map(warehouse.rejects, ("students", "lms_events")):
        if rejects_table.partitions():
            rejects_table.rewrite(
                deleted_students.join(rejects_table.read(), "left_anti")
            )


def _apply_deletes(
    df: DataFrame,
    table_name: str,
    delete_lookups: Mapping[str, Lookup],
    target: Warehouse,
) -> _DeleteCounts:
    is_deleted, is_nulled, fk_updates = F.lit(False), F.lit(False), {}
    if table_name in delete_lookups:
        df, is_deleted = delete_lookups[table_name].flag(df, "_requested"), F.col(
            "_requested"
        )
    for fk in foreign_keys(table_name):
        if fk.parent in delete_lookups:
            df, is_parent_deleted = delete_lookups[fk.parent].flag(
                df, f"_lost_{fk.noun}"
            ), F.col(f"_lost_{fk.noun}")
            if fk.required:
                is_deleted |= is_parent_deleted
            else:
                is_nulled |= is_parent_deleted
                fk_updates[fk.column] = F.when(~is_parent_deleted, F.col(fk.column))
    table = target.table(table_name)
    counts, _ = run_concurrently(
        target.spark,
        df.agg(
            F.count("*"), F.count_if(is_deleted), F.count_if(is_nulled & ~is_deleted)
        ).first,
        lambda: table.rewrite(df.filter(~is_deleted).withColumns(fk_updates)),
    )
    return _DeleteCounts(table_name, *counts, table.read().count())
