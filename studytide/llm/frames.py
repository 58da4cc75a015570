"""DataFrame helpers shared by the text operators."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytide.session import create_scratch_folder

DOCUMENT_KEY = ["doc_key", "text_hash"]
MISSING_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``DOCUMENT_KEY`` columns and nest each input row in a ``doc`` struct to avoid name collisions.

    The key is never null. It distinguishes rows with duplicate or missing IDs unless their texts also match.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MISSING_ID)).alias("doc_key"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("doc"),
    )


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in a shared ``folder``, clean up its shuffle files and read it back.

    The result survives executor loss. It also gives its side of a join a plain shuffle, which
    adaptive query execution needs in order to split a skewed key on the other side across tasks.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def find_frequent_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the values of ``key`` that occur in more than ``threshold`` rows."""
    return materialize(
        df.groupBy(key).count().filter(F.col("count") > threshold).select(key)
    )


def add_group_row_number(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, in a deterministic pseudo-random order.

    Each group is salted into buckets by a hash of ``order_cols``. Rows are numbered per bucket, then offset
    by the sizes of the preceding buckets. Using about sqrt(row count) buckets keeps the partitions of both
    windows small. ``df`` is scanned several times, and ``group_col`` must not contain nulls.
    """
    salted = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*order_cols), F.lit(math.isqrt(df.count()) + 1))
    )
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("_lane"))
    offsets = (
        salted.groupBy(group_col, "_lane")
        .count()
        .select(group_col, "_lane", (running_total - F.col("count")).alias("_start"))
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_lane").orderBy(*order_cols)
    )
    return salted.join(offsets, [group_col, "_lane"]).select(
        *df.columns, (F.col("_start") + bucket_row_number - 1).alias(output_col)
    )
