"""Test the compute cost and parallelism of the tree hyperparameter search."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from studytide.columns import LABEL, MODEL_FEATURES
from studytide.models import training
from studytide.models.training import Search, TrainingData
from studytide.operators.splits import TRAIN


@pytest.fixture(scope="module")
def data(spark):
    features = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(2)) for name in MODEL_FEATURES
    }
    keys = {"student_id": F.col("id"), "week_start": F.lit(date(2025, 1, 6))}
    label = {LABEL: (sum(features.values()) > 11).cast("int")}
    return TrainingData.of(spark.range(1000).withColumns(keys | features | label))


@pytest.fixture(scope="module")
def scaling(data):
    return data.scalings((TRAIN,))[0]


def test_memory_limited_search_runs_sequentially_and_matches_parallel_trials(
    data, scaling, monkeypatch
):
    parallel_trials = training.search(data, scaling, Search(3, 2))
    original_fit = training.fit_trees
    events = []

    def spy_on_fit(*args):
        events.append("start")
        model = original_fit(*args)
        events.append("end")
        return model

    monkeypatch.setattr(training, "fit_trees", spy_on_fit)
    monkeypatch.setattr(training, "MAX_FITTED_ROWS_PER_CORE", 10)
    assert training.search(data, scaling, Search(3, 2)) == parallel_trials
    assert events == ["start", "end"] * 3


def test_loss_curve_is_evaluated_only_for_trials_eligible_for_more_trees(
    data, scaling, monkeypatch
):
    mock_improvement_check = Mock(return_value=True)
    monkeypatch.setattr(training, "FIRST_TREES", 1)
    monkeypatch.setattr(training, "_still_gains", mock_improvement_check)
    assert len(training.search(data, scaling, Search(3, 3))) == 3
    assert [
        call.args[0].getNumTrees for call in mock_improvement_check.call_args_list
    ] == [1]
