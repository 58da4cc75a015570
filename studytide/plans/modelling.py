"""Plans for dropout model preprocessing, training, evaluation and explanation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import LABEL, STUDENT_WEEK
from studytide.jobs.training import prepare_feature_matrix, train_dropout, tune_dropout
from studytide.models import explanation, training
from studytide.models.dropout import DropoutModel
from studytide.models.training import Search
from studytide.operators import evaluation
from studytide.operators.features import build_feature_rows, with_dropout_label
from studytide.operators.splits import (
    TEST,
    class_balance,
    split_chronologically,
    chronological_positions,
)
from studytide.session import create_scratch_folder
from studytide.sources.dataset import Dataset


def load_stored_features(dataset: Dataset) -> DataFrame:
    """Load the stored weekly rows and add the remaining model features and the label."""
    return build_feature_rows(dataset["weekly_features"], dataset["students"])


def train_and_reload(
    dataset: Dataset, search: Search
) -> tuple[DropoutModel, training.TrainingData]:
    """Train and save a model on the stored weekly features, then return the reloaded model and its data."""
    model_dir = create_scratch_folder(dataset.spark)
    training_result = train_dropout(load_stored_features(dataset), model_dir, search)
    return DropoutModel.load(dataset.spark, model_dir), training_result.data


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student-week's chronological position and 70/15/15 train/validation/test assignment."""
    return chronological_positions(Dataset(spark, data_dir)["weekly_features"])


def training_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range, label prevalence and class weight of each chronological split."""
    dataset = Dataset(spark, data_dir)
    return class_balance(
        with_dropout_label(
            split_chronologically(dataset["weekly_features"]).rows,
            dataset["students"],
            "split",
        )
    )


def impute_and_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the feature matrix, using statistics that exclude test rows to avoid leakage."""
    return prepare_feature_matrix(
        load_stored_features(Dataset(spark, data_dir)), create_scratch_folder(spark)
    )


def tune_dropout_model(
    spark: SparkSession, data_dir: str, search: Search = Search(trials=5)
) -> DataFrame:
    """Search the tree hyperparameters and return each trial with its validation ROC AUC."""
    features = load_stored_features(Dataset(spark, data_dir))
    return tune_dropout(features, create_scratch_folder(spark), search).drop(
        "min_leaf_rows"
    )


def train_dropout_model(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Tune, train and save a model, then return its test set predictions and alert threshold."""
    model, training_data = train_and_reload(Dataset(spark, data_dir), search)
    predictions = model.with_probability(training_data.part(TEST))
    return predictions.select(
        *STUDENT_WEEK, LABEL, "dropout_prob", F.lit(model.threshold).alias("threshold")
    )


def dropout_feature_importance(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Rank features by permutation importance, measured as the drop in test ROC AUC."""
    training_result = training.train(
        load_stored_features(Dataset(spark, data_dir)), search
    )
    return explanation.permutation_importance(
        training_result.model, training_result.data.part(TEST)
    )


def explain_student_risk(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Decompose each test row's score into exact Shapley contributions and identify its top risk factor."""
    model_dir = create_scratch_folder(spark)
    training_result = train_dropout(
        load_stored_features(Dataset(spark, data_dir)), model_dir, search
    )
    return explanation.explain(training_result.data.part(TEST), model_dir)


def risk_factor_summary(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Summarise each feature's contribution magnitude on the test set and how often it increases risk."""
    return explanation.summarise_contributions(
        explain_student_risk(spark, data_dir, search)
    )


def ranking_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for each stored model version against actual student outcomes."""
    dataset = Dataset(spark, data_dir)
    report = evaluation.evaluate_versions(dataset["predictions"], dataset["students"])
    return report.select("model_version", "n", "n_positive", "roc_auc", "pr_auc")


def precision_recall_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every candidate alert threshold and flag the selected one."""
    dataset = Dataset(spark, data_dir)
    return evaluation.precision_recall_curve(
        evaluation.with_outcomes(dataset["predictions"], dataset["students"])
    )


def threshold_report_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model version's best alert threshold with its confusion matrix counts and rates."""
    dataset = Dataset(spark, data_dir)
    report = evaluation.evaluate_versions(dataset["predictions"], dataset["students"])
    return report.drop("n", "n_positive", "roc_auc", "pr_auc")
