"""Join a large, possibly skewed table to a smaller one whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from studytide.functions.numeric import zero_if_null
from studytide.session import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 2_000_000
# Only the most frequent keys are salted. A key beyond this limit holds at most 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


class Lookup:
    """The smaller side of a join, checkpointed and sized once.

    Up to ``BROADCAST_BYTES`` it is broadcast to avoid shuffling the large side. Above that, both
    sides are shuffled and each hot key is salted in proportion to its row count.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows = checkpoint(rows)
        row_bytes = sum(map(_estimate_field_bytes, self.rows.schema), F.lit(16))
        self.size_bytes = self.rows.agg(zero_if_null(F.sum(row_bytes))).first()[0]

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to the lookup; ``how`` is inner, left, left_semi or left_anti."""
        return self._join(facts, self.rows, how)

    def flag(self, facts: DataFrame, name: str) -> DataFrame:
        """Add a boolean column marking the ``facts`` whose join key is in the lookup. Lookup keys must be unique."""
        if self.is_empty:
            return facts.withColumn(name, F.lit(False))
        joined = self._join(
            facts, self.rows.select(*self.keys, F.lit(True).alias(name)), "left"
        )
        return joined.select(*facts.columns, F.col(name).isNotNull().alias(name))

    def _join(self, facts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        if self.size_bytes <= BROADCAST_BYTES:
            return facts.join(F.broadcast(lookup), self.keys, how)
        return _salted_join(facts, lookup, self.keys, how)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return F.lit(8)
    return zero_if_null(F.octet_length(F.col(field.name).cast("string"))) + 16


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Identify keys by hash so that null keys are handled too. A collision only salts one extra key.
    key_hash = F.xxhash64(*keys)
    hot_keys = checkpoint(
        facts.groupBy(key_hash.alias("_key"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    # Hashing the partition id spreads duplicate rows across salts and is deterministic on task retries.
    salted_facts = add_salt(
        facts, F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), n_salts)
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
