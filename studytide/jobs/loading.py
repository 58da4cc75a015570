"""Validate the platform export, load it into the warehouse and reconcile row counts."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from studytide.errors import MissingInputError
from studytide.functions.numeric import zero_if_null
from studytide.operators.constraints import (
    RULES,
    UNIQUE_COLUMNS,
    deduplicate_with_counts,
    is_valid,
    validate_events,
    find_orphan_keys,
    with_rejection_reasons,
)
from studytide.operators.joins import Lookup
from studytide.session import run_concurrently, map_concurrently, create_small_df, stage
from studytide.sources import files
from studytide.sources.csv_files import PARSE_ERRORS_COLUMN, read_csv, write_csv
from studytide.sources.table import Table
from studytide.sources.versions import get_current_path
from studytide.sources.warehouse import LAYOUTS, TableSource, Warehouse

log = logging.getLogger(__name__)

# Parent tables are loaded before child tables; tables within a step are independent.
LOAD_STEPS = (("cohorts",), ("modules", "students"), ("lms_events",))
EXPORTED_TABLES = tuple(name for step in LOAD_STEPS for name in step)


class LoadStats(NamedTuple):
    """Row counts for one file. The duplicate, rejected and loaded counts sum to ``rows_read``."""

    table_name: str
    rows_read: int
    rows_repeated: int
    rows_rejected: int
    rows_loaded: int


class _ParsedFile(NamedTuple):
    """A parsed file with its duplicate ids (``repeated``) and unique constraint violations by column (``shared``)."""

    batch: str
    rows: DataFrame
    rows_read: int
    repeated: Lookup
    shared: dict[str, Lookup]


def export_tables(spark: SparkSession, tables: TableSource, folder: str) -> None:
    """Write the four platform tables as the gzipped CSV export that ``load_export`` reads."""
    map_concurrently(
        spark,
        lambda name: write_csv(tables[name], f"{folder}/{name}.csv", compress=True),
        EXPORTED_TABLES,
    )


def load_export(
    input_dir: str, warehouse: Warehouse, *, truncate: bool = False
) -> list[LoadStats]:
    """Validate the CSV files in ``input_dir`` and append them to the warehouse.

    Exact duplicates are dropped. Rows that violate a constraint or contain an unparseable number are
    written to the rejects table with their rejection reasons. Loads are idempotent because the file
    fingerprint is the batch id. Missing files are skipped; if all are missing, the path is assumed to
    be wrong and ``MissingInputError`` is raised before any table is modified. ``truncate`` first
    truncates the four tables and all tables that reference them.
    """
    spark = warehouse.spark
    parsed_files = map_concurrently(
        spark, partial(_parse_export_file, input_dir, warehouse), EXPORTED_TABLES
    )
    if not any(parsed_files.values()):
        raise MissingInputError(
            f"{input_dir} holds no CSV of {', '.join(EXPORTED_TABLES)}."
        )
    if truncate:
        for name in reversed(LAYOUTS):
            warehouse.table(name).truncate()
        for name in EXPORTED_TABLES:
            warehouse.rejects(name).truncate()
    load_stats = []
    for step in LOAD_STEPS:
        tables_to_load = [name for name in step if parsed_files[name]]
        load_stats += map_concurrently(
            spark,
            lambda name: _load(warehouse, name, parsed_files[name]),
            tables_to_load,
        ).values()
    for stats in load_stats:
        log.info("%s: %d rows read, %d repeated, %d rejected, %d loaded.", *stats)
    return load_stats


def reset_and_reload(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Truncate and reload the warehouse from ``input_dir``; return each table's row count before and after."""

    def count_rows(name: str) -> int:
        return warehouse[name].count()

    counts_before = map_concurrently(warehouse.spark, count_rows, RULES)
    # A truncated table contains only the new batch, so reuse the count the load took from the written files.
    counts_after = {
        stats.table_name: stats.rows_loaded
        for stats in load_export(input_dir, warehouse, truncate=True)
    }
    counts_after |= map_concurrently(
        warehouse.spark,
        count_rows,
        [name for name in RULES if name not in counts_after],
    )
    rows = [
        (
            name,
            counts_before[name],
            "request" if name in EXPORTED_TABLES else "cascade",
            counts_after[name],
        )
        for name in RULES
    ]
    return create_small_df(
        warehouse.spark,
        rows,
        "table_name string, rows_before long, emptied_by string, rows_after long",
    )


def load_stats_to_df(spark: SparkSession, accounts: list[LoadStats]) -> DataFrame:
    """Convert load statistics to a DataFrame."""
    count_columns_ddl = ", ".join(f"{name} bigint" for name in LoadStats._fields[1:])
    return create_small_df(spark, accounts, f"table_name string, {count_columns_ddl}")


def quarantine_events(
    events: DataFrame, parent_tables: TableSource, warehouse: Warehouse
) -> None:
    """Overwrite the event table with valid, deduplicated ``events`` and its rejects table with the rest."""
    valid_df, rejected_df = validate_events(events, parent_tables)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("lms_events").replace(valid_df),
        lambda: warehouse.rejects("lms_events").replace(rejected_df),
    )


def _parse_export_file(
    input_dir: str, warehouse: Warehouse, name: str
) -> _ParsedFile | None:
    spark = warehouse.spark
    table = warehouse.table(name)
    path = get_current_path(spark, f"{input_dir}/{name}.csv")
    if path is None:
        log.warning("%s holds no %s.csv; the table is skipped.", input_dir, name)
        return None
    (primary_key,) = table.keys
    df, rows_read = _stage_with_total(
        read_csv(spark, path, table.schema, keep_unreadable=True), F.count("*")
    )

    def find_unique_violations(column: str) -> Lookup:
        grouped = df.dropna(subset=[column]).groupBy(column)
        min_id_col = f"_owner_of_{column}"
        id_ranges = grouped.agg(
            F.min(primary_key).alias(min_id_col), F.max(primary_key).alias("_last")
        )
        return Lookup(
            id_ranges.filter(F.col(min_id_col) < F.col("_last")).drop("_last"), [column]
        )

    duplicate_ids, unique_violations = run_concurrently(
        spark,
        lambda: _find_duplicate_ids(df, primary_key),
        lambda: map_concurrently(
            spark, find_unique_violations, UNIQUE_COLUMNS.get(name, ())
        ),
    )
    return _ParsedFile(
        files.fingerprint(spark, path), df, rows_read, duplicate_ids, unique_violations
    )


def _stage_with_total(rows: DataFrame, total: Column) -> tuple[DataFrame, int]:
    """Stage ``rows`` and compute the aggregate ``total`` in the same pass."""
    observation = Observation()
    return (
        stage(rows.observe(observation, total.alias("total"))),
        observation.get["total"],
    )


def _find_duplicate_ids(rows: DataFrame, primary_key: str) -> Lookup:
    """Return the primary key values that occur more than once, including null."""
    return Lookup(
        rows.groupBy(primary_key).count().filter("count > 1").select(primary_key),
        [primary_key],
    )


def _load(warehouse: Warehouse, name: str, parsed_file: _ParsedFile) -> LoadStats:
    table = warehouse.table(name)
    (primary_key,) = table.keys
    if table.has_batch(parsed_file.batch):
        _, n_duplicates = _deduplicate_candidates(
            parsed_file.repeated.flag(parsed_file.rows, "_repeated"), primary_key
        )
    else:
        n_duplicates = _append_rows_and_rejects(warehouse, name, parsed_file)
    n_loaded = table.read_batch(parsed_file.batch).count()
    return LoadStats(
        name,
        parsed_file.rows_read,
        n_duplicates,
        parsed_file.rows_read - n_duplicates - n_loaded,
        n_loaded,
    )


def _append_rows_and_rejects(
    warehouse: Warehouse, name: str, parsed_file: _ParsedFile
) -> int:
    """Append each distinct row to the target or rejects table; return the number of duplicates dropped."""
    table = warehouse.table(name)
    rejects_table = warehouse.rejects(name)
    (primary_key,) = table.keys
    validated_df = _validate_rows(warehouse, name, parsed_file).withColumn(
        "copies", F.lit(1)
    )
    valid_df = validated_df.filter(is_valid())
    rejected_df = validated_df.filter(~is_valid())
    n_duplicates = 0
    if not parsed_file.repeated.is_empty:
        # Stage invalid rows and duplicate candidates in one pass so that only this small subset is rescanned.
        staged_df = stage(rejected_df)
        deduped_df, n_duplicates = _deduplicate_candidates(
            staged_df.drop("copies"), primary_key
        )
        resolved_df = _clear_resolved_duplicate_flags(deduped_df, primary_key)
        valid_df = valid_df.unionByName(resolved_df.filter(is_valid()))
        rejected_df = staged_df.filter(
            ~_is_duplicate_candidate(primary_key)
        ).unionByName(resolved_df.filter(~is_valid()))
    # Write the target table last so that a committed batch implies its rejects are complete.
    rejects_table.append(rejected_df, parsed_file.batch)
    table.append(valid_df, parsed_file.batch)
    return n_duplicates


def _validate_rows(
    warehouse: Warehouse, name: str, parsed_file: _ParsedFile
) -> DataFrame:
    """Add rejection ``reasons`` and the ``_repeated`` duplicate id flag to the parsed rows.

    When rows conflict on a unique column, only the one with the lowest id passes that check. All rows
    that share an id are flagged as duplicates pending a full-row comparison.
    """
    table = warehouse.table(name)
    df = parsed_file.repeated.flag(parsed_file.rows, "_repeated")
    (primary_key,) = table.keys
    violations = {
        "unreadable_value": F.col(PARSE_ERRORS_COLUMN).isNotNull(),
        "missing_id": F.col(primary_key).isNull(),
        f"duplicate_{primary_key}": F.col("_repeated"),
    }
    for column in (primary_key, *parsed_file.shared):
        if (
            duplicate_values := parsed_file.shared.get(column)
        ) and not duplicate_values.is_empty:
            df = duplicate_values.join(df, "left")
            violations[f"duplicate_{column}"] = F.col(primary_key) > F.col(
                f"_owner_of_{column}"
            )
        if existing_values := _find_existing_values(table, parsed_file.rows, column):
            df = existing_values.flag(df, f"_stored_{column}")
            violations[f"stored_{column}"] = F.col(f"_stored_{column}")
    return with_rejection_reasons(
        df, name, find_orphan_keys(parsed_file.rows, name, warehouse), violations
    )


def _is_duplicate_candidate(primary_key: str) -> Column:
    """Match rows with a duplicate or null id. Only these can be exact duplicates and need a full-row comparison."""
    return F.col("_repeated") | F.col(primary_key).isNull()


def _deduplicate_candidates(rows: DataFrame, primary_key: str) -> tuple[DataFrame, int]:
    """Return the deduplicated candidate rows and the number of exact duplicates dropped."""
    return _stage_with_total(
        deduplicate_with_counts(rows.filter(_is_duplicate_candidate(primary_key))),
        zero_if_null(F.sum(F.col("copies") - 1)),
    )


def _clear_resolved_duplicate_flags(
    deduped_df: DataFrame, primary_key: str
) -> DataFrame:
    """Remove the duplicate id rejection reason from rows whose id is unique after deduplication.

    Conflicting rows with the same id all remain rejected, since there is no way to tell which is correct.
    """
    flagged_df = _find_duplicate_ids(
        deduped_df.dropna(subset=[primary_key]), primary_key
    ).flag(deduped_df, "_disputed")
    other_reasons = F.array_join(
        F.array_remove(F.split("reasons", ","), f"duplicate_{primary_key}"), ","
    )
    reasons = F.when(F.col("_disputed"), F.col("reasons")).otherwise(other_reasons)
    return flagged_df.withColumn("reasons", reasons).drop("_disputed")


def _find_existing_values(table: Table, rows: DataFrame, column: str) -> Lookup | None:
    if not table.partitions():
        return None
    return Lookup(
        rows.select(column).distinct().join(table.read(), column, "left_semi"), [column]
    )
