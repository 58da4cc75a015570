"""Dropout classifier training: tune hyperparameters on the validation set, refit, then evaluate once on the test set."""

import logging
import math
import random
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import LABEL, MODEL_FEATURES, TIME_ORDER
from studytide.errors import NoDataError
from studytide.models.boosting import (
    SEED,
    WEIGHT_COL,
    Booster,
    ValidationSet,
    TreeParams,
)
from studytide.models.dropout import DropoutModel, predict
from studytide.models.scaling import Scaling, Subset
from studytide.operators.evaluation import (
    RAW_SCORE_BUCKET_WIDTH,
    evaluate,
    roc_auc_by_key,
)
from studytide.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    split_chronologically,
    split_sizes,
)
from studytide.session import cached, checkpoint, run_concurrently, map_concurrently

log = logging.getLogger(__name__)

DEPTHS = range(3, 9)
LEARNING_RATE_RANGE = (0.01, 0.3)
SUBSAMPLE_RANGE = (0.6, 1.0)
FEATURE_FRACTION_RANGE = (0.5, 1.0)
MIN_LEAF_ROWS_RANGE = (1, 50)
# Initial tree count per trial. The top third of trials, if still improving, continue with three times as many.
FIRST_TREES = 16
GROWTH_FACTOR = 3
MAX_ROWS_PER_TASK = 1_000_000
# Each concurrent fit keeps a copy of its rows on the heap, at a few hundred bytes per row.
MAX_FITTED_ROWS_PER_CORE = 1_000_000
# A fit on binned rows keeps two copies, at 25 bytes per row.
MAX_BINNED_ROWS_PER_CORE = 6_000_000
# MLlib has less startup overhead per tree level, as it needs no Python worker, but a much higher per-row cost.
MAX_MLLIB_ROWS = 2_500_000


class Search(NamedTuple):
    """The number of trials, and the maximum tree count a trial can reach while it is still improving.

    A trial is still improving if its last third of trees reduced the validation loss by an average fraction of
    ``min_gain`` per tree. The default is a quarter of MLlib's tolerance; lower values allow more trees but take longer.
    """

    trials: int = len(DEPTHS)
    max_trees: int = 800
    min_gain: float = 0.0025


class Trial(NamedTuple):
    """One hyperparameter search trial, numbered from 1."""

    number: int
    settings: TreeParams
    validation_auc: float


@dataclass(frozen=True)
class TrainingData:
    """Feature rows with their chronological ``split``, checkpointed because training scans them repeatedly."""

    rows: DataFrame
    sizes: dict[str, int]
    positive_weight: float

    @classmethod
    def of(cls, features: DataFrame) -> "TrainingData":
        split_df, n_rows = split_chronologically(checkpoint(features))
        sizes = split_sizes(n_rows)
        if not sizes[TRAIN]:
            raise NoDataError(f"{n_rows} feature rows are too few to train on.")
        n_positives = split_df.filter(
            (F.col("split") == TRAIN) & (F.col(LABEL) == 1)
        ).count()
        # Fall back to 1.0 if there are no negatives; otherwise every row would have zero weight.
        return cls(
            split_df, sizes, (sizes[TRAIN] - n_positives) / max(n_positives, 1) or 1.0
        )

    def part(self, *splits: str) -> DataFrame:
        return self.rows.filter(F.col("split").isin(*splits))

    def scalings(self, *split_groups: tuple[str, ...]) -> list[Scaling]:
        """Fit one ``Scaling`` for each tuple of split names in ``split_groups``."""
        subsets = [
            Subset(F.col("split").isin(*splits), sum(map(self.sizes.get, splits)))
            for splits in split_groups
        ]
        return Scaling.fit(self.rows, MODEL_FEATURES, subsets)

    @contextmanager
    def matrix(self, scaling: Scaling, *splits: str) -> Iterator[DataFrame]:
        """Yield cached MLlib input, partitioned and sorted deterministically so that sampling is reproducible."""
        n_rows = sum(self.sizes[split] for split in splits)
        # The square root balances task startup overhead against the work per task.
        n_partitions = math.ceil(
            max(math.sqrt(n_rows) / 100, n_rows / MAX_ROWS_PER_TASK)
        )
        weight = (
            F.when(F.col(LABEL) == 1, self.positive_weight)
            .otherwise(1.0)
            .alias(WEIGHT_COL)
        )
        partitioned_df = (
            self.part(*splits)
            .repartition(n_partitions, *TIME_ORDER)
            .sortWithinPartitions(*TIME_ORDER)
        )
        vector = array_to_vector(scaling.vector()).alias("features")
        with cached(partitioned_df.select(vector, LABEL, weight)) as matrix:
            yield matrix

    def fitting(
        self, scaling: Scaling, *splits: str
    ) -> AbstractContextManager[DataFrame | Booster]:
        """Prepare the input to ``fit_trees``, choosing the faster backend for the row count."""
        n_rows = sum(self.sizes[split] for split in splits)
        if n_rows <= MAX_MLLIB_ROWS:
            return self.matrix(scaling, *splits)
        return nullcontext(
            Booster(self.part(*splits), n_rows, scaling, self.positive_weight)
        )

    def validation(
        self, scaling: Scaling, train_matrix: DataFrame | Booster
    ) -> AbstractContextManager[DataFrame | ValidationSet]:
        """Prepare the validation set, binning it if ``train_matrix`` is binned."""
        if isinstance(train_matrix, Booster):
            return nullcontext(
                ValidationSet(train_matrix, self.part(VALIDATION), self.positive_weight)
            )
        return self.matrix(scaling, VALIDATION)


class TrainingResult(NamedTuple):
    """A fitted model with its training data, search trials and test set ``metrics``."""

    model: DropoutModel
    data: TrainingData
    trials: list[Trial]
    metrics: dict

    def report(self) -> dict:
        """Build the training report that is saved alongside the model."""
        split_gains = self.model.trees.featureImportances.toArray().tolist()
        return {
            **build_search_report(self.trials),
            "metrics": self.metrics,
            "rows": self.data.sizes,
            "positive_weight": self.data.positive_weight,
            "split_gains": dict(
                zip(self.model.scaling.features, split_gains, strict=True)
            ),
        }


def sample_hyperparameters(budget: Search) -> list[TreeParams]:
    """Sample hyperparameters reproducibly, cycling through depths and spacing learning rates evenly on a log scale."""
    if min(budget.trials, budget.max_trees) < 1:
        raise ValueError("At least one trial and one tree are needed.")
    rng, (min_rate, max_rate) = random.Random(SEED), LEARNING_RATE_RANGE

    def sample_trial(trial: int) -> TreeParams:
        golden_ratio_offset = trial * (3 - math.sqrt(5)) / 2 % 1
        learning_rate = round(
            max_rate * (min_rate / max_rate) ** golden_ratio_offset, 4
        )
        fractions = (
            round(rng.uniform(*bounds), 4)
            for bounds in (SUBSAMPLE_RANGE, FEATURE_FRACTION_RANGE)
        )
        n_trees = min(FIRST_TREES, budget.max_trees)
        depth = DEPTHS[trial % len(DEPTHS)]
        return TreeParams(
            n_trees, depth, learning_rate, *fractions, rng.randint(*MIN_LEAF_ROWS_RANGE)
        )

    return [sample_trial(trial) for trial in range(budget.trials)]


def fit_trees(
    matrix: DataFrame | Booster, settings: TreeParams
) -> GBTClassificationModel:
    """Fit gradient-boosted trees on the input prepared by ``TrainingData.fitting``."""
    if isinstance(matrix, Booster):
        return matrix.fit(settings)
    classifier = GBTClassifier(
        labelCol=LABEL,
        weightCol=WEIGHT_COL,
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        seed=SEED,
    )
    return classifier.fit(matrix)


def search(
    data: TrainingData,
    scaling: Scaling,
    budget: Search,
    refit_booster: Booster | None = None,
) -> list[Trial]:
    """Run successive halving and return each trial at the tree count with its best validation ROC AUC.

    MLlib's early stopping triggers at the first tree that does not reduce the validation loss, which with
    subsampling is often the second. The loss is therefore evaluated over a window of trees instead.

    A single fit leaves cores idle between tree levels, so once only the best trial remains active,
    ``refit_booster`` trains concurrently with the same hyperparameters, if there is memory for both.
    """
    active, results = dict(enumerate(sample_hyperparameters(budget), 1)), []
    with data.fitting(scaling, TRAIN) as matrix, data.validation(
        scaling, matrix
    ) as validation_set:
        spark = data.rows.sparkSession
        rows_per_core = (
            MAX_BINNED_ROWS_PER_CORE
            if isinstance(matrix, Booster)
            else MAX_FITTED_ROWS_PER_CORE
        )
        while active:
            max_concurrency = (
                spark.sparkContext.defaultParallelism
                * rows_per_core
                // data.sizes[TRAIN]
            )
            fit_tasks = [
                partial(fit_trees, matrix, settings) for settings in active.values()
            ]
            if (
                refit_booster
                and results
                and max_concurrency > 2
                and list(active) == [best_trial(results).number]
            ):
                fit_tasks.append(partial(refit_booster.trees, *active.values()))
            models = dict(
                zip(
                    active,
                    run_concurrently(
                        spark, *fit_tasks, at_once=max(max_concurrency, 1)
                    ),
                    strict=False,
                )
            )
            aucs = _validation_aucs(data, scaling, models, validation_set)
            results += [
                Trial(number, settings, aucs[number])
                for number, settings in active.items()
            ]
            log.info("Best after %d fits: %s", len(results), best_trial(results))
            top_trials = sorted(active, key=lambda number: -aucs[number])[
                : math.ceil(len(active) / GROWTH_FACTOR)
            ]
            unfinished = [
                number
                for number in top_trials
                if active[number].n_trees < budget.max_trees
            ]
            is_improving = map_concurrently(
                spark,
                lambda number: _still_gains(models[number], validation_set, budget),
                unfinished,
            )
            active = {
                number: active[number]._replace(
                    n_trees=min(
                        GROWTH_FACTOR * active[number].n_trees, budget.max_trees
                    )
                )
                for number in unfinished
                if is_improving[number]
            }
    return [
        best_trial([trial for trial in results if trial.number == number + 1])
        for number in range(budget.trials)
    ]


def _still_gains(
    trees: GBTClassificationModel,
    validation_set: DataFrame | ValidationSet,
    budget: Search,
) -> bool:
    losses = (
        validation_set.losses(trees)
        if isinstance(validation_set, ValidationSet)
        else trees.evaluateEachIteration(validation_set)
    )
    window = len(losses) // GROWTH_FACTOR
    return window > 0 and min(losses[-window:]) < min(losses[:-window]) * (
        1 - budget.min_gain * window
    )


def _validation_aucs(
    data: TrainingData,
    scaling: Scaling,
    trees: dict[int, GBTClassificationModel],
    validation_set: DataFrame | ValidationSet,
) -> dict:
    """Compute each model's ROC AUC. It is undefined for a single-class validation set, so all models then score 0.5."""
    if isinstance(validation_set, ValidationSet):
        scores_df = validation_set.scores(trees)
    else:
        validation_df = data.part(VALIDATION).select(
            LABEL, scaling.vector().alias("vector")
        )
        for number, model in trees.items():
            validation_df = predict(model, validation_df, F.col("vector"), str(number))
        scores_df = validation_df.unpivot(
            LABEL, list(map(str, trees)), "trial", "dropout_prob"
        )
    aucs = {
        int(trial): auc
        for trial, auc in roc_auc_by_key(scores_df, ["trial"]).dropna().collect()
    }
    return {number: aucs.get(number, 0.5) for number in trees}


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest validation ROC AUC, breaking ties by lowest trial number."""
    return min(trials, key=lambda trial: (-trial.validation_auc, trial.number))


def build_search_report(trials: Sequence[Trial]) -> dict:
    """Build a serialisable report of the best hyperparameters and all trials."""
    best = best_trial(trials)
    trial_records = [
        {**trial.settings._asdict(), "validation_auc": trial.validation_auc}
        for trial in trials
    ]
    return {
        "settings": best.settings._asdict(),
        "validation_auc": best.validation_auc,
        "trials": trial_records,
    }


def train(features: DataFrame, budget: Search = Search()) -> TrainingResult:
    """Tune hyperparameters, refit on the training and validation sets, and select the threshold on the test set."""
    data = TrainingData.of(features)
    trial_scaling, scaling = data.scalings((TRAIN,), (TRAIN, VALIDATION))
    with data.fitting(scaling, TRAIN, VALIDATION) as matrix:
        trials = search(
            data, trial_scaling, budget, matrix if isinstance(matrix, Booster) else None
        )
        model = DropoutModel(scaling, fit_trees(matrix, best_trial(trials).settings))
    metrics = (
        evaluate(
            model.with_probability(data.part(TEST)), band_width=RAW_SCORE_BUCKET_WIDTH
        )
        .first()
        .asDict()
    )
    return TrainingResult(
        replace(model, threshold=metrics.pop("threshold")), data, trials, metrics
    )
