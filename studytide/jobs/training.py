"""Jobs that train and save the dropout model and the student profiles."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import MODEL_FEATURES, PLATFORM, STUDENT_WEEK
from studytide.errors import NoDataError
from studytide.models import training
from studytide.models.profiles import (
    StudentVectors,
    fit_candidate_profiles,
    fit_profiles,
    load_cluster_assignments,
    with_silhouette_scores,
)
from studytide.models.scaling import Scaling, Subset
from studytide.models.training import Search, TrainingResult, TrainingData
from studytide.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    split_chronologically,
    split_sizes,
)
from studytide.session import checkpoint, create_small_df
from studytide.sources.reports import write_report

log = logging.getLogger(__name__)


def prepare_feature_matrix(features: DataFrame, output_dir: str) -> DataFrame:
    """Impute and standardise all rows using statistics from the non-test rows, and save the statistics as JSON."""
    split_df, n_rows = split_chronologically(checkpoint(features))
    [scaling] = Scaling.fit(
        split_df,
        MODEL_FEATURES,
        [Subset(F.col("split") != TEST, n_rows - split_sizes(n_rows)[TEST])],
    )
    write_report(features.sparkSession, output_dir, scaling.to_document())
    return split_df.select(*STUDENT_WEEK, *scaling.columns())


def tune_dropout(
    features: DataFrame, output_dir: str, search: Search = Search()
) -> DataFrame:
    """Run a hyperparameter search, save the best parameters as JSON and return one row per trial."""
    data = TrainingData.of(features)
    trials = training.search(data, *data.scalings((TRAIN,)), search)
    best = training.best_trial(trials)
    sizes = (data.sizes[TRAIN], data.sizes[VALIDATION])
    write_report(
        features.sparkSession, output_dir, training.build_search_report(trials)
    )
    log.info(
        "Best validation ROC AUC: %.4f, with %s.", best.validation_auc, best.settings
    )
    return create_small_df(
        features.sparkSession,
        [
            (trial.number, *trial.settings, *sizes, trial.validation_auc, trial is best)
            for trial in trials
        ],
        "trial int, n_trees int, max_depth int, learning_rate double, row_share double, feature_share double,"
        " min_leaf_rows int, n_train bigint, n_validation bigint, validation_auc double, is_best boolean",
    )


def train_dropout(
    features: DataFrame,
    model_dir: str,
    search: Search = Search(),
    run_id: str | None = None,
    source: str = PLATFORM,
) -> TrainingResult:
    """Train the classifier and save it with its source, preprocessing, threshold, hyperparameters and test metrics."""
    result = training.train(features, search)
    result = result._replace(model=replace(result.model, source=source))
    result.model.save(features.sparkSession, model_dir, result.report(), run_id)
    log.info(
        "Saved the dropout model; threshold %.4f, on test rows: %s",
        result.model.threshold,
        result.metrics,
    )
    return result


def train_profiles(features: DataFrame, model_dir: str, k: int = 0) -> DataFrame:
    """Fit and save ``k`` student profiles and return the assignments. ``k=0`` selects k by silhouette score."""
    students = StudentVectors.of(features)
    models = (
        with_silhouette_scores(students, [fit_profiles(students, k)])
        if k
        else fit_candidate_profiles(students)
    )
    if not models:
        raise NoDataError(
            "Choosing a number of profiles takes at least three students who differ."
        )
    model = models[0]
    model.save(model_dir, model.assign(students.rows))
    cluster_sizes = dict(zip(model.names, model.clusters.sizes.tolist(), strict=True))
    log.info(
        "Saved %d profiles with silhouette %s: %s",
        model.k,
        model.silhouette,
        cluster_sizes,
    )
    assignments = load_cluster_assignments(features.sparkSession, model_dir)
    return assignments.select(
        "student_id", F.lit(model.k).alias("k"), "cluster_id", "cluster_name"
    )
