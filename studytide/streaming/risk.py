"""Streaming jobs that score feature rows and maintain the prediction, alert and latest-risk tables."""

from pyspark.sql import DataFrame, SparkSession

from studytide.columns import PLATFORM
from studytide.jobs.records import append_predictions, create_alerts, with_predicted_at
from studytide.jobs.scoring import SCORE_COLUMNS
from studytide.models.dropout import DropoutModel
from studytide.operators.predictions import latest_predictions
from studytide.session import cached
from studytide.sources.schemas import PREDICTIONS
from studytide.sources.table import DEFAULT_BUCKETS, by_bucket
from studytide.sources.warehouse import Warehouse
from studytide.streaming.base import StreamJob, read_matching_rows

_LATEST_RISK_COLUMNS = (
    "student_id",
    "prediction_id",
    "predicted_at",
    "model_version",
    "dropout_prob",
    "risk_label",
)


class RiskAlerts(StreamJob):
    """Appends an alert to the warehouse for every high or critical prediction."""

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, folder, warehouse.table("alerts"))
        self.warehouse = warehouse

    def process(self, rows: DataFrame, batch_id: str) -> None:
        create_alerts(self.warehouse, rows, batch_id)


class LatestRisk(StreamJob):
    """Maintains each student's latest prediction in ``table``, ignoring older predictions that arrive late."""

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        schema = {name: PREDICTIONS[name] for name in _LATEST_RISK_COLUMNS}
        self.table = self._own_table(
            "latest_risk", schema, ("student_id",), by_bucket("student_id", num_buckets)
        )

    def process(self, rows: DataFrame, batch_id: str) -> None:
        existing_df = read_matching_rows(self.table, rows, ["student_id"])
        self.table.upsert(
            latest_predictions(
                existing_df.unionByName(rows.select(*_LATEST_RISK_COLUMNS))
            ),
            batch_id,
        )


class ScoreAndAlert(StreamJob):
    """Scores feature rows and appends the resulting predictions and alerts to the warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        model_dir: str,
        run_id: str | None = None,
    ):
        super().__init__(
            warehouse.spark,
            folder,
            warehouse.table("predictions"),
            warehouse.table("alerts"),
        )
        self.warehouse = warehouse
        self.model = DropoutModel.load(self.spark, model_dir, run_id).require_source(
            PLATFORM
        )

    def process(self, rows: DataFrame, batch_id: str) -> None:
        # The sort that assigns prediction IDs reads the scores twice, so cache them to run inference only once.
        with cached(
            with_predicted_at(self.model.score(rows).select(*SCORE_COLUMNS))
        ) as scores_df:
            # Derive alerts from the stored predictions, so they stay consistent even if a restart loads a new model.
            create_alerts(
                self.warehouse,
                append_predictions(self.warehouse, scores_df, batch_id),
                batch_id,
            )
