"""Project directory layout for a deployment's tables, feature stores, models and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studytide.columns import PLATFORM
from studytide.errors import SourceMismatchError
from studytide.jobs.features import SOURCES
from studytide.models.dropout import DropoutModel
from studytide.sources import files
from studytide.sources.feature_store import (
    get_feature_store,
    read_features,
    parse_source_name,
)
from studytide.sources.reports import read_report_table, write_report
from studytide.sources.table import list_superseded_paths
from studytide.sources.versions import COMMITS
from studytide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Project:
    """Paths under ``folder`` that jobs use to exchange data.

    Student ids can collide across sources, so each ``source`` has its own feature store, models and
    reports. Artifacts from other sources are rejected.
    """

    spark: SparkSession
    folder: str
    source: str = PLATFORM

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.folder}/tables")

    @property
    def raw_dir(self) -> str:
        return f"{self.folder}/raw"

    @property
    def features_dir(self) -> str:
        return f"{self.folder}/features"

    @property
    def dropout_dir(self) -> str:
        return f"{self.folder}/models/{self.source}/dropout"

    @property
    def profiles_dir(self) -> str:
        return f"{self.folder}/models/{self.source}/profiles"

    @property
    def reports_dir(self) -> str:
        return f"{self.folder}/reports/{self.source}"

    def features(self, path: str | None = None) -> DataFrame:
        """Read this source's feature store, or the one at ``path``. Raise if it belongs to another source."""
        path = (
            path or get_feature_store(self.spark, self.features_dir, self.source).path
        )
        if parse_source_name(path) in set(SOURCES) - {self.source}:
            raise SourceMismatchError(
                f"{path} holds the people of source {parse_source_name(path)!r}, not of {self.source!r}."
            )
        return read_features(self.spark, path)

    def dropout_model(self, run_id: str | None = None) -> DropoutModel:
        return DropoutModel.load(self.spark, self.dropout_dir, run_id).require_source(
            self.source
        )

    def publish(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the report ``name`` and return its row count."""
        write_report(self.spark, f"{self.reports_dir}/{name}", {}, {"rows": df})
        return self.published(name).count()

    def published(self, name: str) -> DataFrame:
        return read_report_table(self.spark, f"{self.reports_dir}/{name}", "rows")

    def superseded(self) -> list[str]:
        """List output directories superseded by a later write. Models are excluded, as older versions remain in use."""
        patterns = ("{tables,raw,features}/*", "{reports,streams}/*/*", "reports/*/*/*")
        commit_paths = [
            path
            for pattern in patterns
            for path in files.glob(self.spark, self.folder, f"{pattern}/{COMMITS}")
        ]
        return [
            stale_path
            for path in commit_paths
            for stale_path in list_superseded_paths(self.spark, path.rpartition("/")[0])
        ]
