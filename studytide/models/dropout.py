"""The saved dropout classifier: preprocessing, boosted trees and an alert threshold."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import DEFAULT_MODEL_VERSION, PLATFORM
from studytide.errors import MissingInputError, SourceMismatchError
from studytide.functions.numeric import round_double
from studytide.functions.risk import DEFAULT_THRESHOLD, risk_label
from studytide.models.scaling import Scaling
from studytide.sources import files
from studytide.sources.reports import SUMMARY_FILE
from studytide.sources.versions import new_version, iter_versions_desc

TREES_FOLDER = "trees"


def round_probability(probability: Column) -> Column:
    """Round a predicted probability to nine decimal places.

    The least significant bits depend on the order in which a processor sums the tree outputs, and
    identical rows must get identical scores on every executor.
    """
    return F.rint(probability * 1e9) / 1e9


def predict(
    trees: GBTClassificationModel,
    rows: DataFrame,
    vector: Column,
    name: str = "dropout_prob",
) -> DataFrame:
    """Score the scaled feature array ``vector`` with ``trees`` and add the rounded probability as column ``name``."""
    scored = trees.transform(
        rows.withColumn(trees.getFeaturesCol(), array_to_vector(vector))
    )
    return scored.select(
        *rows.columns, round_probability(vector_to_array("probability")[1]).alias(name)
    )


def find_latest_model_path(
    spark: SparkSession, folder: str, run_id: str | None = None
) -> str:
    """Return the path of the latest model in ``folder``, optionally filtered by ``run_id``."""
    for version in iter_versions_desc(spark, folder):
        if run_id in (None, version.facts["run_id"]):
            return version.path
    description = f"dropout model with run id {run_id!r}" if run_id else "dropout model"
    raise MissingInputError(f"No {description} in {folder}. Train one first.")


def load_training_history(spark: SparkSession, folder: str) -> list[dict]:
    """Return the run ID, threshold, settings and test metrics of every model in ``folder``, newest first."""
    history = []
    for version in iter_versions_desc(spark, folder):
        summary = files.read_json(spark, f"{version.path}/{SUMMARY_FILE}")
        run_info = {
            name: summary.get(name) for name in ("threshold", "settings", "metrics")
        }
        history.append(
            {"run_id": version.facts["run_id"] or DEFAULT_MODEL_VERSION, **run_info}
        )
    return history


@dataclass(frozen=True)
class DropoutModel:
    """Scores feature rows from ``source``. ``version`` is stored with every prediction."""

    scaling: Scaling
    trees: GBTClassificationModel
    threshold: float = DEFAULT_THRESHOLD
    version: str = DEFAULT_MODEL_VERSION
    source: str = PLATFORM

    @property
    def uid(self) -> str:
        """Unique ID of the fitted model, preserved across save and load."""
        return self.trees.uid

    def require_source(self, source: str) -> "DropoutModel":
        """Return this model, or raise ``SourceMismatchError`` if it was not trained on ``source``."""
        if source != self.source:
            raise SourceMismatchError(
                f"The dropout model was trained on source {self.source!r}, not on {source!r}."
            )
        return self

    def with_probability(self, features: DataFrame) -> DataFrame:
        """Add ``dropout_prob`` at full precision. Rows are scored independently, without a shuffle."""
        return predict(self.trees, features, self.scaling.vector())

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``dropout_prob`` (rounded for storage), ``threshold``, ``risk_label`` and ``model_version``."""
        scored = self.with_probability(features).withColumn(
            "dropout_prob", round_double("dropout_prob", 4)
        )
        return scored.withColumns(
            {
                "threshold": F.lit(self.threshold),
                "risk_label": risk_label("dropout_prob", self.threshold),
                "model_version": F.lit(self.version),
            }
        )

    def save(
        self, spark: SparkSession, folder: str, report: dict, run_id: str | None = None
    ) -> None:
        """Save a new model version in ``folder``, with ``report`` in its JSON summary. Older versions stay loadable."""
        summary = {
            "source": self.source,
            "threshold": self.threshold,
            "features": list(self.scaling.features),
            **report,
            "scaling": self.scaling.to_document(),
        }
        with new_version(spark, folder, run_id=run_id) as version:
            self.trees.save(f"{version.path}/{TREES_FOLDER}")
            files.write_json(spark, f"{version.path}/{SUMMARY_FILE}", summary)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, run_id: str | None = None
    ) -> "DropoutModel":
        path = find_latest_model_path(spark, folder, run_id)
        summary = files.read_json(spark, f"{path}/{SUMMARY_FILE}")
        scaling = Scaling.from_document(summary["scaling"])
        trees = GBTClassificationModel.load(f"{path}/{TREES_FOLDER}")
        return cls(
            scaling,
            trees,
            summary["threshold"],
            run_id or DEFAULT_MODEL_VERSION,
            summary["source"],
        )
