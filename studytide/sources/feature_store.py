"""Feature stores: model-ready weekly features for each source, stored as Parquet partitioned by week."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import STUDENT_WEEK
from studytide.errors import MissingInputError
from studytide.sources import files
from studytide.sources.schemas import FEATURE_STORE
from studytide.sources.table import BY_WEEK, Table
from studytide.sources.versions import get_current_path

log = logging.getLogger(__name__)

_PREFIX = "weekly_features_"


def get_feature_store(spark: SparkSession, folder: str, source: str) -> Table:
    """Return the feature store table for ``source`` in ``folder``."""
    return Table(
        spark, f"{folder}/{_PREFIX}{source}", FEATURE_STORE, STUDENT_WEEK, BY_WEEK
    )


def parse_source_name(path: str) -> str | None:
    """Extract the source name from a feature store path, or return None if the prefix does not match."""
    basename = path.rstrip("/").rpartition("/")[2]
    return basename.removeprefix(_PREFIX) if basename.startswith(_PREFIX) else None


def find_feature_store(spark: SparkSession, folder: str, source: str) -> str:
    """Return the feature store path for ``source``, falling back to the first other store in ``folder``.

    A fallback store covers different students, so do not use this in jobs that write the platform's tables.
    """
    preferred_path = get_feature_store(spark, folder, source).path
    if get_current_path(spark, preferred_path):
        return preferred_path
    for path in files.glob(spark, folder, f"{_PREFIX}*"):
        if get_current_path(spark, path):
            log.warning(
                "There is no feature store for source %r; using %s.", source, path
            )
            return path
    raise MissingInputError(f"No feature store in {folder}. Run the feature job first.")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the available columns of a feature store, or of any Parquet data with the same layout.

    NaN is converted to null because other tools use it for missing values.
    """
    current_path = get_current_path(spark, path)
    if current_path is None:
        raise MissingInputError(
            f"No feature store at {path}. Run the feature job first."
        )
    df = (
        spark.read.parquet(path)
        if current_path == path
        else Table(spark, path, FEATURE_STORE).read()
    )
    nan_to_null_exprs = {
        name: F.nanvl(name, F.lit(None))
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    return df.withColumns(
        nan_to_null_exprs | {"week_start": F.col("week_start").cast("date")}
    )
