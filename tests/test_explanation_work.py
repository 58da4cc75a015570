"""Test the partition count used for explanations. Each task has the overhead of preparing every model leaf."""

from datetime import date

import numpy as np
from pyspark.sql import functions as F

from studytide.columns import LABEL, MODEL_FEATURES
from studytide.models import explanation
from studytide.models.boosting import Booster, TreeParams
from studytide.models.dropout import DropoutModel
from studytide.models.scaling import FeatureStats, Scaling
from tests.comparing import to_pandas


def test_partition_count_depends_on_row_count_not_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    random_features = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(2)) for name in MODEL_FEATURES
    }
    keys = {"student_id": F.col("id"), "week_start": F.lit(date(2025, 1, 6))}
    features_df = session.range(100 * parallelism).withColumns(
        keys
        | random_features
        | {LABEL: (sum(random_features.values()) > 11).cast("int")}
    )
    scaling = Scaling(dict.fromkeys(MODEL_FEATURES, FeatureStats()))
    trees = Booster(features_df, 100 * parallelism, scaling, 1.0).fit(
        TreeParams(1, 3, 0.3, 1.0, 1.0, 5)
    )
    DropoutModel(scaling, trees).save(session, str(tmp_path), {})

    session.conf.set("spark.sql.shuffle.partitions", 200)
    default_batch_df = explanation.explain(features_df, str(tmp_path))
    assert default_batch_df.rdd.getNumPartitions() == parallelism
    monkeypatch.setattr(explanation, "EXPLAINED_AT_ONCE", 40)
    small_batch_df = explanation.explain(features_df, str(tmp_path))
    assert small_batch_df.rdd.getNumPartitions() == 3 * parallelism
    default_batch_pdf, small_batch_pdf = (
        to_pandas(df).sort_values("student_id").select_dtypes("number")
        for df in (default_batch_df, small_batch_df)
    )
    assert len(default_batch_pdf) == 100 * parallelism and np.array_equal(
        default_batch_pdf, small_batch_pdf
    )
