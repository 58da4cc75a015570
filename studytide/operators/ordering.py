"""Row numbering, pagination and top-N per key, without shuffling a whole table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.operators.joins import Lookup
from studytide.session import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33
# Pages that end beyond this row use a distributed sort instead of a top-k.
TOP_K_LIMIT = 10_000
MAX_INLINE_CODES = 100


class NumberedRows(NamedTuple):
    """Numbered rows and the count of distinct numbers assigned."""

    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame, order: SortOrder, name: str = "position", start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``. ``order`` must have no ties.

    Each range partition of a distributed sort numbers its own rows, offset by the sizes of the preceding
    partitions. Only those sizes are collected. The sort is checkpointed because its range boundaries are
    sampled and must not change between counting and reading the partitions.
    """
    return number_rows_without_shuffle(rows.orderBy(*order), name, start)


def number_rows_without_shuffle(
    rows: DataFrame, name: str, start: int = 1
) -> NumberedRows:
    """Checkpoint ``rows`` and number them consecutively in their current order, without shuffling them."""
    checkpointed = checkpoint(rows.withColumn("_slot", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")
    partition_sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    partition_offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    numbered = checkpointed.withColumn(
        name, partition_offset + F.col("_slot") % (1 << _ROW_BITS)
    ).drop("_slot")
    return NumberedRows(numbered, sum(partition_sizes.values()))


def ordinal_encode(rows: DataFrame, column: str, name: str) -> NumberedRows:
    """Add each row's zero-based index among the sorted distinct values of ``column``; nulls stay null.

    ``total`` is the number of distinct values. A small mapping is inlined as a literal; a large one is joined.
    """
    categories = rows.select(column).dropna().distinct()
    values = [
        value for (value,) in categories.orderBy(column).take(MAX_INLINE_CODES + 1)
    ]
    if 0 < len(values) <= MAX_INLINE_CODES:
        return NumberedRows(
            rows.withColumn(name, F.array_position(F.lit(values), F.col(column)) - 1),
            len(values),
        )
    mapping, total = number_rows(categories, [column], name, start=0)
    return NumberedRows(Lookup(mapping, [column]).join(rows, "left"), total)


def paginate(rows: DataFrame, order: SortOrder, page_size: int) -> DataFrame:
    """Add each row's one-based ``position`` and ``page``, and the ``total`` row count."""
    if page_size < 1:
        raise ValueError("page_size must be positive.")
    numbered, total = number_rows(rows, order)
    page = F.expr(f"(position - 1) div {page_size} + 1")
    return numbered.withColumns({"page": page, "total": F.lit(total).cast("bigint")})


def fetch_page(
    rows: DataFrame, order: SortOrder, limit: int, offset: int = 0
) -> DataFrame:
    """Return up to ``limit`` rows after skipping ``offset``, with their ``position`` and the ``total`` row count."""
    if limit < 1 or offset < 0:
        raise ValueError("limit must be positive and offset must not be negative.")
    end = offset + limit
    if end <= TOP_K_LIMIT:
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = rows.orderBy(*order).limit(end).withColumn("position", position)
        total = rows.count()
    else:
        numbered, total = number_rows(rows, order)
    page = numbered.filter(F.col("position").between(offset + 1, end))
    return page.withColumn("total", F.lit(total).cast("bigint"))


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so hot keys do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= n)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")
