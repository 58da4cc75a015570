"""Estimate the mean Euclidean silhouette score of student groups in time linear in the number of students.

The exact score needs all pairwise distances. Instead, each group is hash-partitioned into slices of
bounded size, and each student is compared with one slice of every group. Students are bucketed into blocks
and groups into panels. Each task compares one block with one panel, so both can grow without limit.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.kernels import geometry
from studytide.operators.joins import Lookup
from studytide.session import repartition_for_compute

PEERS = 1024
SLICES_PER_TASK = 4


def silhouette_by_group(members: DataFrame, peers: int = PEERS) -> DataFrame:
    """Compute ``n_students`` and ``silhouette`` (null if there is only one group) per ``grouping`` and ``group``.

    ``members`` has ``student_id``, ``vector``, a ``group`` and an integer ``grouping`` that identifies
    alternative clusterings of the same students.

    Distances to a group of up to ``peers`` members are exact. For a larger group, a student's mean
    distance has a standard error of at most ``sqrt(2 / peers)`` times the distances' standard deviation (4%
    by default). Every member is sampled equally often, so these errors largely cancel in the mean.
    """
    sizes = (
        members.groupBy("grouping", "group")
        .count()
        .withColumn("slices", _next_power_of_two(F.col("count") / peers))
    )
    rows_per_task = SLICES_PER_TASK * peers
    partition_keys = ["grouping", "block", "panel"]
    grid_dims = sizes.groupBy("grouping").agg(
        F.greatest(
            F.max("slices"), _next_power_of_two(F.sum("count") / rows_per_task)
        ).alias("blocks"),
        F.ceil(F.sum(F.col("count") / F.col("slices")) / rows_per_task).alias("panels"),
    )
    assignments_sql = """concat(
        transform(sequence(0, panels - 1), panel -> named_struct('block', home, 'panel', panel, 'judged', true)),
        transform(sequence(home % slices, blocks - 1, slices), block ->
            named_struct('block', block, 'panel', pmod(code, panels), 'judged', false))
    )"""
    replicated = (
        Lookup(sizes.join(grid_dims, "grouping"), ["grouping", "group"])
        .join(members)
        .selectExpr(
            "*", "pmod(xxhash64(student_id), blocks) AS home", "xxhash64(group) AS code"
        )
        .selectExpr(
            "grouping",
            "group",
            "code",
            "student_id",
            "vector",
            f"inline({assignments_sql})",
        )
    )

    def compute_distances(table: pa.Table) -> pa.Table:
        is_query = table["judged"].to_numpy()
        intra_dist, inter_dist = geometry.mean_distances(
            geometry.as_matrix(table["vector"]), table["code"].to_numpy(), is_query
        )
        query_keys = {
            name: table[name].filter(is_query)
            for name in ("grouping", "group", "student_id")
        }
        distance_cols = {
            "inside": pa.array(intra_dist, from_pandas=True),
            "outside": pa.array(inter_dist, from_pandas=True),
        }
        return pa.table(query_keys | distance_cols)

    dtypes = dict(members.dtypes)
    schema = f"grouping int, group {dtypes['group']}, student_id {dtypes['student_id']}, inside double, outside double"
    distances = (
        repartition_for_compute(replicated, *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(compute_distances, schema)
    )
    intra_dist = F.max("inside")
    inter_dist = F.min("outside")
    score = F.coalesce(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
        F.lit(0.0),
    )
    scores = distances.groupBy("grouping", "group", "student_id").agg(
        F.when(inter_dist.isNotNull(), score).alias("score")
    )
    return scores.groupBy("grouping", "group").agg(
        F.count("*").alias("n_students"), F.avg("score").alias("silhouette")
    )


def _next_power_of_two(value: Column) -> Column:
    """Round up to a power of two, so that every slice count divides the number of blocks."""
    return F.pow(2, F.ceil(F.log2(F.greatest(value, F.lit(1))))).cast("bigint")
