"""Tests for histogram-based gradient boosting, using MLlib as the reference implementation."""

import gc
from datetime import date
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from studytide.columns import LABEL, MODEL_FEATURES
from studytide.jobs.training import train_dropout
from studytide.kernels import binned
from studytide.models import boosting, explanation, training
from studytide.models.boosting import Booster, ValidationSet, TreeParams
from studytide.models.dropout import DropoutModel
from studytide.models.training import Search, TrainingData
from studytide.operators.splits import TEST, TRAIN, VALIDATION
from tests.comparing import to_pandas

SUBSAMPLING_SETTINGS = TreeParams(
    n_trees=3,
    max_depth=3,
    learning_rate=0.3,
    row_share=0.7,
    feature_share=0.6,
    min_leaf_rows=5,
)


@pytest.fixture(scope="module")
def data(spark):
    # Synthetic data with feature cardinalities from one to thousands; a third of the labels are positive.
    random_features = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n**3)) / n**3
        for n, name in enumerate(MODEL_FEATURES, 1)
    }
    keys = {"student_id": F.col("id"), "week_start": F.lit(date(2025, 1, 6))}
    risk = (
        sum(random_features[MODEL_FEATURES[i]] for i in (1, 4, 21, 22))
        + F.pmod(F.hash("id"), F.lit(100)) / 50
    )
    return TrainingData.of(
        spark.range(4000).withColumns(
            keys | random_features | {LABEL: (risk > 3.3).cast("int")}
        )
    )


@pytest.fixture(scope="module")
def scaling(data):
    return data.scalings((TRAIN,))[0]


def make_booster(data, scaling, partitions=2):
    return Booster(
        data.part(TRAIN).repartition(partitions),
        data.sizes[TRAIN],
        scaling,
        data.positive_weight,
    )


def scores(data, scaling, trees):
    scored_pdf = to_pandas(DropoutModel(scaling, trees).with_probability(data.rows))
    return scored_pdf.sort_values("student_id").dropout_prob.tolist()


def test_trees_match_mllib_without_subsampling(data, scaling):
    params = TreeParams(4, 4, 0.3, row_share=1.0, feature_share=1.0, min_leaf_rows=100)
    with data.matrix(scaling, TRAIN) as matrix:
        expected = training.fit_trees(matrix, params)
        actual = make_booster(data, scaling).fit(params)
        assert actual.evaluateEachIteration(matrix) == pytest.approx(
            expected.evaluateEachIteration(matrix)
        )
    assert (
        actual.treeWeights == expected.treeWeights
        and actual.totalNumNodes == expected.totalNumNodes
    )
    assert scores(data, scaling, actual) == pytest.approx(
        scores(data, scaling, expected), abs=1e-6
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-6
    )


def test_warm_start_matches_full_fit_regardless_of_partitioning(
    data, scaling, monkeypatch
):
    full_fit = make_booster(data, scaling).fit(SUBSAMPLING_SETTINGS)
    monkeypatch.setattr(binned, "BLOCK_ROWS", 500)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(boosting, "MAX_LINEAGE", 1)
    incremental_booster = make_booster(data, scaling, partitions=7)
    incremental_booster._grow = Mock(wraps=incremental_booster._grow)
    assert (
        incremental_booster.fit(SUBSAMPLING_SETTINGS._replace(n_trees=2)).getNumTrees
        == 2
    )
    assert scores(
        data, scaling, incremental_booster.fit(SUBSAMPLING_SETTINGS)
    ) == scores(data, scaling, full_fit)
    assert incremental_booster._grow.call_count == SUBSAMPLING_SETTINGS.n_trees


def test_histograms_count_all_rows_or_sampled_fraction():
    rng, n_rows = np.random.default_rng(0), 40_000
    values = rng.integers(binned.BINS, size=(3, n_rows))
    labels = rng.integers(2, size=n_rows)
    table = pa.table(
        [*values, labels, rng.integers(-(2**63), 2**63, size=n_rows)],
        names=list("abcde"),
    )
    packed = binned.pack_blocks(
        table.to_batches(7_000), [np.arange(binned.BINS - 1) + 0.5] * 3
    )
    blocks = [binned.unpack(list(batch.to_pylist()[0].values())) for batch in packed]
    [[full_histogram]], [[sampled_histogram]] = (
        binned.histograms(blocks, 3, {1: (1, 9)}, [3], fraction, 12345)
        for fraction in (1.0, 0.6)
    )
    for label, feature in np.ndindex(2, 3):
        counts = np.bincount(
            values[feature, (values[1] > 9) & (labels == label)], minlength=binned.BINS
        )
        assert (
            full_histogram[label, feature].tolist()
            == (counts * (4 * label - 2 + 1j)).tolist()
        )
    assert sampled_histogram.imag.sum() / full_histogram.imag.sum() == pytest.approx(
        0.6, abs=0.01
    )


def test_large_input_trains_saves_and_explains_binned_model(
    data, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "MAX_MLLIB_ROWS", 1000)
    monkeypatch.setattr(training, "GBTClassifier", Mock(side_effect=AssertionError))
    trained = train_dropout(data.rows.drop("split"), str(tmp_path), Search(2, 4))
    explained_pdf = to_pandas(
        explanation.explain(trained.data.part(TEST), str(tmp_path))
    )
    assert trained.metrics["roc_auc"] > 0.7
    assert np.allclose(
        explained_pdf.log_odds,
        np.log(explained_pdf.dropout_prob / (1 - explained_pdf.dropout_prob)),
        atol=1e-6,
    )


def test_single_class_input_produces_trees_without_splits(data, scaling):
    single_class_df = data.part(TRAIN).withColumn(LABEL, F.lit(1))
    assert (
        Booster(single_class_df, data.sizes[TRAIN], scaling, 1.0)
        .fit(SUBSAMPLING_SETTINGS)
        .totalNumNodes
        == SUBSAMPLING_SETTINGS.n_trees
    )


def test_blocks_are_persisted_uncompressed_between_tree_levels(
    data, scaling, monkeypatch
):
    original_persist, storage_levels = RDD.persist, []
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: storage_levels.append(level) or original_persist(rdd, level),
    )
    make_booster(data, scaling).fit(SUBSAMPLING_SETTINGS)
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


@pytest.mark.parametrize("label", [0, 1])
def test_max_residuals_sum_exactly_across_histogram_batches(label):
    n_rows = 2 * binned.HISTOGRAM_BATCH_ROWS + 1
    sign = 2 * label - 1
    batch = pa.record_batch(
        [np.zeros(n_rows), np.full(n_rows, label), np.arange(n_rows)], names=list("abc")
    )
    blocks = [
        binned.unpack(list(packed.to_pylist()[0].values()))
        for packed in binned.pack_blocks([batch], [np.array([0.5])])
    ]
    misclassifying_trees = [({}, np.array([-50 * sign], np.float32))]
    [[histogram]] = binned.histograms(blocks, 1, {}, [1], 1.0, 1, misclassifying_trees)
    assert histogram[label, 0, 0] == histogram.sum() == n_rows * (4 * sign + 1j)


def test_binned_validation_scores_and_losses_match_mllib(data, scaling):
    booster = make_booster(data, scaling)
    validation_df = data.part(VALIDATION)
    models = {n: booster.fit(SUBSAMPLING_SETTINGS._replace(n_trees=n)) for n in (1, 3)}
    validation_set = ValidationSet(booster, validation_df, data.positive_weight)
    with data.matrix(scaling, VALIDATION) as matrix:
        for trial_id, trees in models.items():
            expected_df = (
                DropoutModel(scaling, trees)
                .with_probability(validation_df)
                .select(LABEL, "dropout_prob")
            )
            actual_df = (
                validation_set.scores(models)
                .where(F.col("trial") == trial_id)
                .drop("trial")
            )
            assert sorted(actual_df.collect()) == sorted(expected_df.collect())
            assert validation_set.losses(trees) == pytest.approx(
                trees.evaluateEachIteration(matrix), rel=1e-12
            )


def test_binned_search_does_not_build_validation_vectors(data, scaling, monkeypatch):
    monkeypatch.setattr(training, "MAX_MLLIB_ROWS", 1000)
    monkeypatch.setattr(training, "FIRST_TREES", 3)
    monkeypatch.setattr(training, "predict", Mock(side_effect=AssertionError))
    monkeypatch.setattr(training, "array_to_vector", Mock(side_effect=AssertionError))
    [trial] = training.search(data, scaling, Search(1, 4))
    assert trial.validation_auc > 0.7


def test_training_partitions_are_balanced(data, scaling, monkeypatch):
    monkeypatch.setattr(binned, "BLOCK_ROWS", 100)
    blocks = make_booster(data, scaling, partitions=20)._blocks
    row_counts = blocks.mapPartitions(
        lambda partition: [sum(len(labels) for _, labels, *_ in partition)]
    ).collect()
    assert (
        sum(row_counts) == data.sizes[TRAIN]
        and len(row_counts) > 1
        and max(row_counts) < 1.03 * min(row_counts)
    )


def test_refit_alongside_last_trial_matches_fresh_fit(data, scaling, monkeypatch):
    monkeypatch.setattr(training, "MAX_MLLIB_ROWS", 1000)
    monkeypatch.setattr(training, "FIRST_TREES", 1)
    monkeypatch.setattr(training, "_still_gains", Mock(return_value=True))
    refit_booster = make_booster(data, scaling)
    [trial] = training.search(data, scaling, Search(1, 3), refit_booster)
    refit_booster._grow = Mock(side_effect=AssertionError)
    fresh_booster = make_booster(data, scaling)
    for params in (trial.settings._replace(n_trees=n) for n in (1, 3)):
        assert refit_booster.trees(params) == fresh_booster.trees(params)


def test_fit_freezes_gc_on_python_workers(spark, data, scaling):
    make_booster(data, scaling).fit(SUBSAMPLING_SETTINGS)
    assert (
        spark.sparkContext.range(32, numSlices=32)
        .map(lambda _: gc.get_freeze_count())
        .max()
        > 10_000
    )


@pytest.mark.parametrize("n_features", [1, 5, 6, 7, 23])
def test_packed_bins_are_compact_and_deep_node_counts_are_exact(n_features):
    rng = np.random.default_rng(n_features)
    n_rows = 5_001
    values = rng.integers(binned.BINS, size=(n_features, n_rows))
    labels = rng.integers(2, size=n_rows)
    batch = pa.record_batch(
        {
            str(i): column
            for i, column in enumerate([*values, labels, np.arange(n_rows)])
        }
    )
    [packed] = binned.pack_blocks(
        [batch], [np.arange(binned.BINS - 1) + 0.5] * n_features
    )
    block = binned.unpack(list(packed.to_pylist()[0].values()))
    assert sum(array.nbytes for array in block) <= 25 * n_rows

    split_features = rng.integers(n_features, size=128)
    thresholds = rng.integers(8, 24, 128)
    row_nodes = np.ones(n_rows, int)
    for _ in range(7):
        row_nodes = 2 * row_nodes + (
            values[split_features[row_nodes], np.arange(n_rows)] > thresholds[row_nodes]
        )
    expected = np.zeros((256, 2, n_features, binned.BINS))
    np.add.at(expected, (row_nodes, labels, np.arange(n_features)[:, None], values), 1)
    splits = {
        node: (int(split_features[node]), int(thresholds[node]))
        for node in range(1, 128)
    }
    nodes = [2 * node + node % 2 for node in range(64, 128)]
    [actual] = binned.histograms([block], n_features, splits, nodes, 1.0, 1)
    assert np.array_equal(actual.imag, expected[nodes])


def test_features_are_sent_as_one_array_and_match_per_column_binning(
    data, scaling, monkeypatch
):
    booster = make_booster(data, scaling)
    validation_df = data.part(VALIDATION).coalesce(1)
    column_counts = []
    original_map_in_arrow = type(validation_df).mapInArrow
    monkeypatch.setattr(
        type(validation_df),
        "mapInArrow",
        lambda *args: column_counts.append(len(args[0].columns))
        or original_map_in_arrow(*args),
    )
    [actual] = booster.packed(validation_df).collect()
    wide_table = validation_df.select(
        *scaling.columns(), LABEL, F.xxhash64("student_id", "week_start")
    ).toArrow()
    [expected] = binned.pack_blocks(wide_table.to_batches(), booster._cuts)
    assert column_counts == [3] and [actual.asDict()] == expected.to_pylist()
