"""Train gradient-boosted trees on large datasets, stored on the executors as blocks of bin indices.

This uses the same algorithm and model type as MLlib's ``GBTClassifier``. MLlib traverses several
objects per row at every tree level. Here each level is one aggregation over 25 bytes per row that covers
only the smaller child of each split; the sibling's histogram is derived by subtraction from the parent's.
"""

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import LABEL, STUDENT_WEEK
from studytide.kernels import binned, geometry
from studytide.models.dropout import round_probability
from studytide.models.scaling import Scaling
from studytide.operators.ordering import number_rows_without_shuffle
from studytide.session import checkpoint, temporary_folder, create_small_df
from studytide.sources import files

SEED = 42
WEIGHT_COL = "weight"
# As in MLlib, bin edges come from a sample of about this many rows. All rows are then binned and counted.
BINNING_SAMPLE_ROWS = 10_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_DIRECT_RESULTS = 64
# Persisting margins rewrites every block, so updates are batched over this many trees.
TREES_PER_UPDATE = 2
# Recompute margins from scratch after this many updates to keep the lineage short without a checkpoint.
MAX_LINEAGE = 24
# PySpark compresses serialized storage, which would have to be decompressed at every tree level.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
_NODE_DATA_SCHEMA = (
    "struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,"
    " gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class TreeParams(NamedTuple):
    """Tunable hyperparameters. ``row_share`` subsamples rows per tree and ``feature_share`` features per split."""

    n_trees: int
    max_depth: int
    learning_rate: float
    row_share: float
    feature_share: float
    min_leaf_rows: int


class Node(NamedTuple):
    """A tree node's row count, total weight, mean residual and split gain (variance reduction)."""

    rows: float
    weight: float
    mean: float
    gain: float = -1.0


class Tree(NamedTuple):
    """A regression tree that adds ``rate`` times the leaf mean to each row's margin."""

    rate: float
    nodes: dict[int, Node]
    splits: dict[int, tuple[int, int]]

    def moves(self, precision: type = np.float32) -> binned.MarginUpdates:
        n_levels = max(self.nodes).bit_length()
        deltas = np.zeros(2 ** (n_levels - 1), precision)
        for leaf in self.nodes.keys() - self.splits.keys():
            deltas[(leaf << n_levels - leaf.bit_length()) - len(deltas)] = (
                self.rate * self.nodes[leaf].mean
            )
        return self.splits, deltas


class Booster:
    """Fits boosted trees to a training set that is binned once and reused across fits.

    A fit that requests more trees with otherwise identical settings warm-starts from the existing trees.
    """

    def __init__(
        self, rows: DataFrame, n_rows: int, scaling: Scaling, positive_weight: float
    ):
        self._spark = rows.sparkSession
        self._positive_weight = positive_weight
        self._grown = {}
        self._scaling, self._fitted = scaling, {}
        sample = self._scaled(rows).filter(
            F.pmod("_lot", F.lit(n_rows)) < BINNING_SAMPLE_ROWS
        )
        vectors, labels, _ = sample.toArrow().columns
        weights = np.where(labels.to_numpy() == 1, positive_weight, 1.0)
        self._cuts = [
            find_bin_edges(values, weights)
            for values in geometry.as_matrix(vectors.combine_chunks()).T
        ]

        n_cores = self._spark.sparkContext.defaultParallelism
        n_tasks = min(
            n_cores * math.ceil(n_rows / n_cores / MAX_ROWS_PER_TASK),
            math.ceil(n_rows / binned.BLOCK_ROWS),
        )
        self._blocks = repartition_evenly(self.packed(rows), n_tasks).rdd.map(
            binned.unpack
        )
        self._merge_depth = 1 if n_tasks <= MAX_DIRECT_RESULTS else 2

    def _scaled(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            self._scaling.vector().alias("vector"),
            LABEL,
            F.xxhash64(*STUDENT_WEEK).alias("_lot"),
        )

    def packed(self, rows: DataFrame) -> DataFrame:
        """Bin feature rows using the training bin edges and pack them into one row per block."""
        schema = ", ".join(f"{name} binary" for name in binned.PACKED_COLUMNS)
        return self._scaled(rows).mapInArrow(
            partial(binned.pack_vectors, cuts=self._cuts), schema
        )

    def moves(self, model: GBTClassificationModel) -> list[binned.MarginUpdates]:
        """Return the full-precision margin updates for each tree of a model produced by ``fit``."""
        return [tree.moves(np.float64) for tree in self._fitted[model.uid]]

    def fit(self, settings: TreeParams) -> GBTClassificationModel:
        """Fit a model with ``settings``. The result does not depend on how the rows are partitioned."""
        trees = self.trees(settings)
        model = _to_mllib_model(self._spark, trees, self._cuts)
        self._fitted[model.uid] = trees
        return model

    def trees(self, settings: TreeParams) -> list[Tree]:
        """Return the trees for ``settings``, growing any that are not already cached."""
        trees = self._grown.setdefault(settings._replace(n_trees=0), [])
        cached_rdds = []
        margin_updates = [tree.moves() for tree in trees]
        n_applied = 0
        try:
            for step in range(settings.n_trees - len(trees)):
                n_batches, n_pending = divmod(step, TREES_PER_UPDATE)
                if not n_pending:
                    base_rdd, offset = (
                        (cached_rdds[-1], n_applied)
                        if n_batches % MAX_LINEAGE
                        else (self._blocks, 0)
                    )
                    updated_rdd, n_applied = base_rdd.map(
                        partial(binned.add_trees, trees=margin_updates[offset:])
                    ), len(margin_updates)
                    cached_rdds.append(updated_rdd.persist(BLOCK_STORAGE))
                trees.append(
                    self._grow(
                        cached_rdds[-1],
                        margin_updates[n_applied:],
                        settings,
                        len(trees),
                    )
                )
                margin_updates.append(trees[-1].moves())
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return trees[: settings.n_trees]

    def _grow(
        self,
        blocks: RDD,
        pending: Sequence[binned.MarginUpdates],
        settings: TreeParams,
        number: int,
    ) -> Tree:
        rng = np.random.default_rng([SEED, number])
        n_features = len(self._cuts)
        hist_kwargs = {
            "share": settings.row_share,
            "salt": int(rng.integers(2**32)) | 1,
            "pending": pending,
        }
        tree = Tree(settings.learning_rate if number else 1.0, {}, {})
        input_rdd = blocks.mapPartitions(binned.freeze_imports)

        def build_histograms(nodes: Sequence[int]) -> dict[int, np.ndarray]:
            hist_fn = partial(
                binned.histograms,
                n_features=n_features,
                splits=tree.splits,
                nodes=nodes,
                **hist_kwargs,
            )
            sums = input_rdd.mapPartitions(hist_fn).treeReduce(
                np.add, self._merge_depth
            )
            # The first tree is fitted to labels encoded as -1 and 1, which are half the residuals at margin 0.
            return dict(
                zip(nodes, sums if number else sums - sums.real / 2, strict=True)
            )

        level_hists = build_histograms([1])
        tree.nodes[1] = self._node(level_hists[1][:, 0].sum(axis=1))
        for depth in range(1, settings.max_depth + 1):
            smaller_children = []
            for node, histogram in sorted(level_hists.items()):
                feature_subset = np.sort(
                    rng.permutation(n_features)[
                        : math.ceil(settings.feature_share * n_features)
                    ]
                )
                if self._split(
                    tree, node, histogram, feature_subset, settings.min_leaf_rows
                ):
                    smaller_children.append(
                        min(
                            2 * node,
                            2 * node + 1,
                            key=lambda child: tree.nodes[child].rows,
                        )
                    )
            if not smaller_children or depth == settings.max_depth:
                break
            child_hists = build_histograms(smaller_children)
            level_hists = child_hists | {
                node ^ 1: level_hists[node // 2] - histogram
                for node, histogram in child_hists.items()
            }
        return tree

    def _split(
        self,
        tree: Tree,
        node: int,
        histogram: np.ndarray,
        allowed: np.ndarray,
        min_rows: int,
    ) -> bool:
        """Split ``node`` on the allowed feature with the highest gain. Return False if no split reduces variance."""
        left = histogram[:, allowed].cumsum(axis=2)
        right = left[..., -1:] - left
        row_counts, weights, means = self._moments(np.stack([left, right], axis=1))
        gains = (
            weights.prod(axis=0)
            * (means[0] - means[1]) ** 2
            / (tree.nodes[node].weight or 1) ** 2
        )
        gains[row_counts.min(axis=0) < min_rows] = 0
        feature_idx, bin_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature_idx, bin_idx] < np.finfo(float).eps:
            return False
        tree.splits[node] = int(allowed[feature_idx]), int(bin_idx)
        tree.nodes[node] = tree.nodes[node]._replace(
            gain=float(gains[feature_idx, bin_idx])
        )
        tree.nodes[2 * node], tree.nodes[2 * node + 1] = (
            self._node(side[:, feature_idx, bin_idx]) for side in (left, right)
        )
        return True

    def _moments(
        self, sums_by_label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute row counts, weights and weighted mean residuals from the negative and positive class sums."""
        negative, positive = sums_by_label
        weighted = negative + self._positive_weight * positive
        return (
            negative.imag + positive.imag,
            weighted.imag,
            weighted.real / np.where(weighted.imag, weighted.imag, 1),
        )

    def _node(self, sums_by_label: np.ndarray) -> Node:
        return Node(*map(float, self._moments(sums_by_label)))


class ValidationSet:
    """Binned validation data for the models of one ``Booster``. Trees split at bin edges, so scores are unaffected."""

    def __init__(self, booster: Booster, rows: DataFrame, positive_weight: float):
        self._moves = booster.moves
        self._positive_weight = positive_weight
        self._packed = checkpoint(booster.packed(rows))

    def scores(self, models: Mapping[int, GBTClassificationModel]) -> DataFrame:
        """Return each row's label and ``dropout_prob`` per model, with the model's key as ``trial``."""
        score_fn = partial(
            binned.probabilities,
            fits={trial: self._moves(model) for trial, model in models.items()},
        )
        scored = self._packed.mapInArrow(
            score_fn, "trial bigint, label tinyint, probability double"
        )
        return scored.select(
            "trial",
            F.col("label").alias(LABEL),
            round_probability(F.col("probability")).alias("dropout_prob"),
        )

    def losses(self, model: GBTClassificationModel) -> list[float]:
        """Return the mean loss after each tree, matching MLlib's ``evaluateEachIteration``."""
        loss_fn = partial(
            binned.losses,
            trees=self._moves(model),
            positive_weight=self._positive_weight,
        )
        sums = self._packed.rdd.map(binned.unpack).map(loss_fn).reduce(np.add)
        return (sums[1:] / sums[0]).tolist()


def repartition_evenly(blocks: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition ``blocks`` into ``n_partitions`` partitions whose row counts differ by at most one.

    ``repartition`` assigns rows round-robin from random offsets, which causes skew when there are only
    a few large rows. Every tree level has to wait for the largest partition.
    """
    numbered, n_blocks = number_rows_without_shuffle(blocks, "_place", start=0)
    return numbered.repartitionById(
        n_partitions, (F.col("_place") * n_partitions / n_blocks).cast("int")
    ).drop("_place")


def find_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ascending weighted-quantile bin edges at value midpoints. Low-cardinality input gets one bin per value."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < binned.BINS:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    edges = []
    for edge, mid_weight in zip(
        midpoints, (cum_weights[:-1] + cum_weights[1:]) / 2, strict=True
    ):
        if mid_weight > (len(edges) + 1) * cum_weights[-1] / binned.BINS:
            edges.append(edge)
    return np.array(edges)


def _to_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], cuts: Sequence[np.ndarray]
) -> GBTClassificationModel:
    """Convert ``trees`` to an MLlib model by writing and loading its saved format, the only public way to build one."""

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"Booster_{uuid.uuid4().hex[:12]}",
        }
        provenance = {"timestamp": 0, "sparkVersion": spark.version}
        params = {"impurity": "variance", "labelCol": LABEL, "weightCol": WEIGHT_COL}
        return json.dumps(
            {
                **identity,
                **provenance,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    node_rows = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _serialise_nodes(tree, cuts)
    ]
    tree_rows = [
        (i, build_metadata("regression.DecisionTreeRegressionModel"), tree.rate)
        for i, tree in enumerate(trees)
    ]
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        numFeatures=len(cuts),
        numTrees=len(trees),
    )
    with temporary_folder(spark) as folder:
        files.write_text(spark, f"{folder}/metadata", model_metadata)
        create_small_df(
            spark, node_rows, f"treeID int, nodeData {_NODE_DATA_SCHEMA}"
        ).write.parquet(f"{folder}/data")
        tree_metadata = create_small_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        tree_metadata.write.parquet(f"{folder}/treesMetadata")
        return GBTClassificationModel.load(folder)


def _serialise_nodes(tree: Tree, cuts: Sequence[np.ndarray]) -> Iterator[dict]:
    """Yield MLlib node records with contiguous IDs, parents first. Squared-residual stats are unused, so set to NaN."""
    mllib_ids = {node_id: idx for idx, node_id in enumerate(sorted(tree.nodes))}
    for node_id, node in tree.nodes.items():
        feature, bin_idx = tree.splits.get(node_id, (-1, None))
        threshold = [] if bin_idx is None else [cuts[feature][bin_idx]]
        yield {
            "id": mllib_ids[node_id],
            "prediction": node.mean,
            "impurity": math.nan,
            "impurityStats": [node.weight, node.weight * node.mean, math.nan],
            "rawCount": int(node.rows),
            "gain": node.gain,
            "leftChild": mllib_ids.get(2 * node_id, -1),
            "rightChild": mllib_ids.get(2 * node_id + 1, -1),
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }
