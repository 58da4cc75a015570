"""Explain the dropout model with global permutation importance and per-row Shapley values."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studytide.columns import LABEL, STUDENT_WEEK
from studytide.functions.numeric import round_double
from studytide.functions.risk import risk_label
from studytide.kernels import geometry, shapley
from studytide.kernels.shapley import Leaf
from studytide.models.dropout import (
    TREES_FOLDER,
    DropoutModel,
    predict,
    find_latest_model_path,
)
from studytide.operators.evaluation import roc_auc_by_key
from studytide.operators.histograms import aggregate_columns
from studytide.session import checkpoint, create_small_df, repartition_for_compute

SHUFFLE_BLOCK_ROWS = 1_000
# Per-leaf setup is repeated for every batch, so each task buffers about this many rows before explaining them.
EXPLAINED_AT_ONCE = 60_000
CONTRIBUTION = "_contribution"


def with_permuted_vectors(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a ``donor`` column holding another row's ``vector``, using one random permutation of all rows.

    Rows are hashed into blocks of bounded size, and vectors are cyclically shifted by one within each block.
    """
    row_hash = F.xxhash64(*STUDENT_WEEK)
    bucketed = rows.withColumn(
        "block", F.pmod(row_hash, max(math.ceil(n_rows / SHUFFLE_BLOCK_ROWS), 1))
    )
    block_window = Window.partitionBy("block").orderBy(row_hash)
    donor = F.coalesce(
        F.lead("vector").over(block_window), F.first("vector").over(block_window)
    )
    return (
        repartition_for_compute(bucketed, "block")
        .withColumn("donor", donor)
        .drop("block")
    )


def permutation_importance(model: DropoutModel, labelled: DataFrame) -> DataFrame:
    """Rank features by the drop in ROC AUC when their values are permuted across rows.

    All permuted variants are scored in one pass. Rows whose value is unchanged reuse their original score.
    """
    features = list(model.scaling.features)
    n_rows = labelled.count()
    rows = with_permuted_vectors(
        labelled.select(*STUDENT_WEEK, LABEL, model.scaling.vector().alias("vector")),
        n_rows,
    )
    rows = checkpoint(predict(model.trees, rows.drop(*STUDENT_WEEK), F.col("vector")))
    variants = rows.selectExpr(
        "*", f"explode(sequence(-1, {len(features) - 1})) AS shuffled"
    )
    unchanged = F.expr("get(donor, shuffled) <=> get(vector, shuffled)")
    permuted_sql = ", ".join(
        f"IF(shuffled = {i}, donor[{i}], vector[{i}])" for i in range(len(features))
    )
    rescored = predict(
        model.trees,
        variants.filter(~unchanged).drop("dropout_prob"),
        F.expr(f"array({permuted_sql})"),
    )
    scored = variants.filter(unchanged).unionByName(rescored)
    aucs = dict(roc_auc_by_key(scored, ["shuffled"]).collect())

    baseline = aucs.get(-1)
    importances = [
        None if baseline is None else baseline - aucs[i] for i in range(len(features))
    ]
    order = sorted(
        range(len(features)), key=lambda i: (-(importances[i] or 0), features[i])
    )
    return create_small_df(
        labelled.sparkSession,
        [
            (features[i], n_rows, baseline, aucs.get(i), importances[i], rank)
            for rank, i in enumerate(order, 1)
        ],
        "feature string, n_test bigint, baseline_auc double, shuffled_auc double, importance double, rank int",
    )


def _read_leaves(
    spark: SparkSession, model_path: str, model: DropoutModel
) -> list[Leaf]:
    """Collect all leaves of a saved model, with values in log-odds. The hyperparameters bound the leaf count."""
    node_data = spark.read.parquet(f"{model_path}/{TREES_FOLDER}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in node_data.collect()}

    def iter_leaves(
        node, weight: float, path: dict[int, tuple[float, float, float]]
    ) -> Iterator[Leaf]:
        if node.leftChild < 0:
            bounds = np.array(list(path.values())).reshape(-1, 3).T
            yield Leaf(
                2 * weight * node.prediction, np.array(list(path), dtype=int), *bounds
            )
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        lower, upper, fraction = path.get(feature, (-math.inf, math.inf, 1.0))
        branches = {
            node.leftChild: (lower, min(upper, threshold)),
            node.rightChild: (max(lower, threshold), upper),
        }
        for child_id, interval in branches.items():
            child = nodes[node.treeID, child_id]
            child_fraction = fraction * child.impurityStats[0] / node.impurityStats[0]
            yield from iter_leaves(
                child, weight, path | {feature: (*interval, child_fraction)}
            )

    tree_weights = enumerate(model.trees.treeWeights)
    return [
        leaf
        for tree_id, weight in tree_weights
        for leaf in iter_leaves(nodes[tree_id, 0], weight, {})
    ]


def repartition_for_explanation(features: DataFrame) -> DataFrame:
    """Repartition to the smallest multiple of the core count with at most about ``EXPLAINED_AT_ONCE`` rows per task."""
    n_cores = features.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(math.ceil(features.count() / n_cores / EXPLAINED_AT_ONCE), 1)
    return features.repartition(n_cores * tasks_per_core, *STUDENT_WEEK)


def explain(
    features: DataFrame, model_dir: str, run_id: str | None = None
) -> DataFrame:
    """Decompose each row's score into one ``<feature>_contribution`` column per feature, in log-odds.

    ``base_log_odds`` and the contributions sum to ``log_odds``, the logit of ``dropout_prob``.
    ``main_reason`` is the feature with the largest positive contribution, or null if there is none.
    """
    spark = features.sparkSession
    model = DropoutModel.load(spark, model_dir, run_id)
    leaves = _read_leaves(
        spark, find_latest_model_path(spark, model_dir, run_id), model
    )
    feature_names = list(model.scaling.features)
    base_value = shapley.expected_value(leaves)
    branches = list(shapley.group_into_branches(leaves))

    @F.arrow_udf("array<double>")
    def contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in geometry.as_matrices(batches, EXPLAINED_AT_ONCE):
            values = shapley.branch_contributions(vectors, branches)
            yield pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * len(feature_names), values.ravel()
            )

    scored = model.with_probability(repartition_for_explanation(features))
    scored = scored.withColumn(
        "risk_label", risk_label(round_double("dropout_prob", 4), model.threshold)
    )
    top_feature_sql = f"element_at(array({', '.join(map(repr, feature_names))}), int(array_position(parts, array_max(parts))))"
    return scored.withColumn("parts", contributions(model.scaling.vector())).selectExpr(
        *STUDENT_WEEK,
        "dropout_prob",
        "risk_label",
        f"aggregate(parts, {base_value!r}D, (total, part) -> total + part) AS log_odds",
        f"{base_value!r}D AS base_log_odds",
        f"IF(array_max(parts) > 0, {top_feature_sql}, NULL) AS main_reason",
        *(
            f"parts[{i}] AS {name}{CONTRIBUTION}"
            for i, name in enumerate(feature_names)
        ),
    )


def summarise_contributions(explanations: DataFrame) -> DataFrame:
    """Summarise ``explain`` output per feature: contribution size and the fraction of rows where it raises the risk."""
    contribution_cols = {
        name.removesuffix(CONTRIBUTION): F.col(name)
        for name in explanations.columns
        if name.endswith(CONTRIBUTION)
    }
    return aggregate_columns(
        explanations,
        [],
        contribution_cols,
        "feature",
        F.avg(F.abs("value")).alias("mean_abs_contribution"),
        F.min("value").alias("min_contribution"),
        F.max("value").alias("max_contribution"),
        F.avg((F.col("value") > 0).cast("int")).alias("share_raised"),
    )
