"""Read-only audits that count integrity constraint violations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.functions.numeric import zero_if_null
from studytide.operators.constraints import RULES, ColumnRule, foreign_keys
from studytide.sources.warehouse import TableSource


def count_column_violations(tables: TableSource) -> DataFrame:
    """Count violations of every not-null and domain constraint in one scan per table."""

    def build_check(rule: ColumnRule, rule_name: str, is_violation: Column) -> Column:
        return F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule_name).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_violation).alias("violations"),
        )

    def audit_table(table: str) -> DataFrame:
        rules = RULES[table]
        checks = [
            build_check(rule, "not_null", rule.is_missing())
            for rule in rules
            if rule.required
        ]
        checks += [
            build_check(rule, "domain", rule.is_out_of_domain())
            for rule in rules
            if rule.allowed
        ]
        counts_df = tables[table].agg(F.array(*checks).alias("findings"))
        return counts_df.select(F.lit(table).alias("table_name"), F.inline("findings"))

    return reduce(DataFrame.unionByName, map(audit_table, RULES))


def find_duplicate_keys(
    df: DataFrame, table: str, key_cols: Sequence[str]
) -> DataFrame:
    """Find duplicate values of a simple or composite key, with the lowest and highest affected student IDs.

    As with a SQL unique constraint, keys containing a null are never duplicates. Key values are joined with ``|``.
    """
    duplicates_df = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min("student_id").alias("first_student_id"),
            F.max("student_id").alias("last_student_id"),
        )
        .filter(F.col("copies") > 1)
    )
    return duplicates_df.select(
        F.lit(f"{table}.{'|'.join(key_cols)}").alias("key_name"),
        F.concat_ws(
            "|", *(F.col(key_col).cast("string") for key_col in key_cols)
        ).alias("key_value"),
        "copies",
        "first_student_id",
        "last_student_id",
    )


def count_orphans(tables: TableSource) -> DataFrame:
    """Count orphan rows for every foreign key. Rows are aggregated by key before the join."""

    def audit_foreign_key(table: str, rule: ColumnRule) -> DataFrame:
        parent_keys_df = tables[rule.parent].select(
            rule.column, F.lit(True).alias("found")
        )
        key_counts_df = tables[table].groupBy(rule.column).agg(F.count("*").alias("n"))
        is_orphan = ~rule.is_missing() & F.col("found").isNull()
        return key_counts_df.join(parent_keys_df, rule.column, "left").select(
            F.lit(table).alias("child_table"),
            F.lit(rule.column).alias("child_column"),
            F.lit(rule.parent).alias("parent_table"),
            zero_if_null(F.sum("n")).alias("child_rows"),
            zero_if_null(F.sum(F.when(rule.is_missing(), F.col("n")))).alias(
                "null_rows"
            ),
            zero_if_null(F.sum(F.when(is_orphan, F.col("n")))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("missing_keys"),
        )

    audit_dfs = (
        audit_foreign_key(table, rule)
        for table in RULES
        for rule in foreign_keys(table)
    )
    return reduce(DataFrame.unionByName, audit_dfs)
