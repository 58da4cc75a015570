"""Test table storage, CSV I/O, feature stores, input file deliveries and scratch folders."""

import csv
import re
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studytide.errors import MissingInputError
from studytide.session import (
    temporary_folder,
    create_scratch_folder,
    get_shared_folder,
    create_small_df,
    repartition_for_compute,
)
from studytide.sources import files
from studytide.sources.csv_files import read_csv, write_csv
from studytide.sources.database import Database
from studytide.sources.dataset import Dataset
from studytide.sources.deliveries import join_by_position
from studytide.sources.feature_store import (
    get_feature_store,
    find_feature_store,
    read_features,
)
from studytide.sources.schemas import EVENTS, to_ddl
from studytide.sources.table import (
    SINGLE_PARTITION,
    Partitioning,
    Table,
    by_bucket,
    list_superseded_paths,
)
from tests.comparing import assert_same_rows

SCHEMA = {"key": "int", "half": "int", "text": "string"}


@pytest.fixture(
    params=[SINGLE_PARTITION, Partitioning("half", "half"), by_bucket("key", 4)],
    ids=["plain", "column", "bucket"],
)
def table(spark, tmp_path, request):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ("key",), request.param)


def rows(spark, **texts_by_key):
    return create_small_df(
        spark,
        [(int(k[1:]), int(k[1:]) % 2, v) for k, v in texts_by_key.items()],
        to_ddl(SCHEMA),
    )


def read_sorted_rows(table):
    return sorted((row.key, row.text) for row in table.read().collect())


def test_appends_and_upserts_are_idempotent_across_compaction(spark, table):
    assert not table.exists() and read_sorted_rows(table) == []
    table.append(rows(spark, k1="a", k2="b"), "first")
    table.upsert(rows(spark, k2="B", k3="C"), "second")
    table.upsert(rows(spark), "nothing")
    table.upsert(rows(spark, k3="CC"))
    for _ in range(2):
        table.append(rows(spark, k1="a", k2="b"), "first")
        table.upsert(rows(spark, k2="B", k3="C"), "second")
        assert read_sorted_rows(table) == [(1, "a"), (2, "B"), (3, "CC")]
        table.compact()
    superseded = {
        Path(folder.removeprefix("file:"))
        for folder in list_superseded_paths(spark, table.path)
    }
    active_files = {
        file.name
        for file in Path(table.path).rglob("*.parquet")
        if superseded.isdisjoint(file.parents)
    }
    assert superseded and active_files == {
        Path(file).name for file in table.read().inputFiles()
    }


def test_upsert_rewrites_only_affected_partition_and_reads_avoid_shuffle(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), SCHEMA, ("key",), by_bucket("key", 8))
    table.replace(rows(spark, **{f"k{key}": "old" for key in range(100)}))
    for key in range(20):
        files_before = set(table.read().inputFiles())
        table.upsert(rows(spark, **{f"k{key}": "new"}), f"stream@{key}")
        assert len(set(table.read().inputFiles()) - files_before) == 1

    monkeypatch.delattr(files, "glob")
    assert read_sorted_rows(table) == [
        (key, "new" if key < 20 else "old") for key in range(100)
    ]
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert len(table.read().inputFiles()) == 8 and table.has_batch("stream@19")
    assert len(table.read(table.partitions_of(rows(spark, k7="any"))).inputFiles()) == 1


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ("key",), Partitioning("half", "half"))
    table.replace(
        rows(spark, k1="a", k2="b").union(
            create_small_df(spark, [(9, None, "z")], to_ddl(SCHEMA))
        )
    )
    files_before = set(table.read().inputFiles())
    table.append(rows(spark, k3="c"), "first")
    table.append(rows(spark, k5="e"), "second")
    table.compact(max_folders=2)
    table.append(rows(spark, k5="again"), "second")
    assert read_sorted_rows(table) == [(1, "a"), (2, "b"), (3, "c"), (5, "e"), (9, "z")]
    assert (
        len(table.read().inputFiles()) == 3
        and len(files_before & set(table.read().inputFiles())) == 2
    )
    assert table.read_batch("first").collect() == [(3, 1, "c")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, k1="a"))
    failing_df = spark.range(4).selectExpr(
        "id AS key", "0 AS half", "IF(id = 3, raise_error('stop'), 'x') AS text"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert read_sorted_rows(table) == [(1, "a")]
    table.replace(table.read().withColumn("text", F.upper("text")))
    assert read_sorted_rows(table) == [(1, "A")]


def test_truncate_clears_rows_and_batch_history(spark, table):
    table.append(rows(spark, k1="a"), "first")
    table.create_if_absent()
    assert read_sorted_rows(table) == [(1, "a")]
    table.truncate()
    assert (
        table.exists()
        and read_sorted_rows(table) == []
        and not table.has_batch("first")
    )


def test_batch_name_does_not_allow_path_traversal(spark, table, tmp_path):
    table.append(rows(spark, k1="a"), "../elsewhere")
    assert table.has_batch("../elsewhere") and not list(tmp_path.rglob("*elsewhere*"))
    assert list(tmp_path.iterdir()) == [Path(table.path)]


def test_csv_round_trip_preserves_special_characters_and_microseconds(spark, tmp_path):
    texts = [
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\t",
        "#",
        "NULL",
        "\\N",
        "é露🙂",
        None,
    ]
    texts += ["\0", '"\0', "\0,"]
    schema = {"n": "int", "text": "string", "at": "timestamp"}
    timestamp = datetime(2025, 10, 19, 23, 59, 59, 999999, tzinfo=UTC)
    original_df = create_small_df(
        spark, [(n, text, timestamp) for n, text in enumerate(texts)], to_ddl(schema)
    )
    write_csv(original_df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), original_df)


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    schema = {"n": "int", "text": "string"}
    lines = ["n,text", *(f'{n},"say ""{n}"", twice"' for n in range(3000))]
    (tmp_path / "plain.csv").write_text("\n".join(lines))
    (tmp_path / "wrapped.csv").write_text("\n".join([*lines, '3000,"two\nlines"']))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        plain_df, multiline_df = (
            read_csv(spark, f"{tmp_path}/{name}.csv", schema)
            for name in ("plain", "wrapped")
        )
        assert [
            df.select(F.spark_partition_id()).distinct().count()
            for df in (plain_df, multiline_df)
        ] == [8, 1]
        assert multiline_df.collect() == [*plain_df.collect(), (3000, "two\nlines")]
        numbered_df = read_csv(
            spark, f"{tmp_path}/plain.csv", schema | {"line": "bigint"}, position="line"
        )
        assert sorted(numbered_df.collect()) == [
            (n, f'say "{n}", twice', n + 1) for n in range(3000)
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_validated_event_parsing_codegen_stays_within_jit_limit(
    spark, odd, tmp_path, capsys
):
    write_csv(odd["lms_events"], str(tmp_path))
    read_csv(spark, str(tmp_path), EVENTS, keep_unreadable=True).explain("codegen")
    # The JVM does not JIT-compile methods with more than 8,000 bytes of bytecode.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    with open(tmp_path / "cohorts.csv", "w", newline="") as file:
        lines = [
            ["capacity", "extra", "cohort_id", "start_date"],
            ["12.0", "x", 1, "2024-09-02"],
            ["?", "", 2, "no"],
        ]
        csv.writer(file).writerows(lines)
    cohorts_df = Dataset(spark, str(tmp_path))["cohorts"].select(
        "cohort_id", "name", "start_date", "capacity"
    )
    assert sorted(cohorts_df.collect()) == [
        (1, None, date(2024, 9, 2), 12),
        (2, None, None, None),
    ]


def test_degree_records_map_source_headers_and_preserve_row_order(spark, tmp_path):
    (tmp_path / "degree_records.csv").mkdir()
    for name, ages in (("a.csv", [30]), ("b.csv", [19, 25, 19])):
        lines = [
            "Age at enrollment,Curricular units 2nd sem (grade),Target",
            *(f"{age},12.5,Dropout" for age in ages),
        ]
        (tmp_path / "degree_records.csv" / name).write_text("\n".join(lines))
    records = sorted(Dataset(spark, str(tmp_path))["degree_records"].collect())
    assert [(row.record_no, row.age_at_enrollment) for row in records] == [
        (1, 30),
        (2, 19),
        (3, 25),
        (4, 19),
    ]
    assert {(row.sem1_grade, row.sem2_grade, row.target) for row in records} == {
        (None, 12.5, "Dropout")
    }


def test_dataset_reads_warehouse_and_raises_on_missing_table(spark, odd, warehouse):
    warehouse.table("cohorts").replace(odd["cohorts"])
    assert_same_rows(Dataset(spark, warehouse.folder)["cohorts"], odd["cohorts"])
    with pytest.raises(MissingInputError, match="alerts"):
        Dataset(spark, warehouse.folder)["alerts"]


def test_find_feature_store_falls_back_to_available_store(spark, tmp_path):
    with pytest.raises(MissingInputError):
        find_feature_store(spark, str(tmp_path), "degree")
    df = create_small_df(
        spark,
        [(1, date(2025, 1, 6), float("nan"))],
        "student_id int, week_start date, avg_score double",
    )
    get_feature_store(spark, str(tmp_path), "vle").replace(df)
    features_df = read_features(
        spark, find_feature_store(spark, str(tmp_path), "degree")
    )
    assert features_df.select(*df.columns).collect() == [(1, date(2025, 1, 6), None)]

    get_feature_store(spark, str(tmp_path), "vle").upsert(
        df.withColumn("week_start", F.lit(date(2025, 1, 13)))
    )
    assert (
        read_features(spark, find_feature_store(spark, str(tmp_path), "vle")).count()
        == 2
    )


def write_input_files(folder, column, values, cuts):
    folder.mkdir()
    for part_index, (start, end) in enumerate(
        zip([0, *cuts], [*cuts, len(values)], strict=True)
    ):
        part = pa.table({column: pa.array(values[start:end], pa.int64())})
        pq.write_table(part, folder / f"part-{part_index}.parquet", row_group_size=2)
    return str(folder)


def test_join_by_position_aligns_rows_across_files(spark, tmp_path):
    left = [n % 3 for n in range(40)]
    right = [n if n % 4 else None for n in range(40)]
    attributes_path = write_input_files(
        tmp_path / "a", "a", left, list(range(3, 40, 3))
    )
    joined_df = join_by_position(
        spark,
        attributes_path,
        write_input_files(tmp_path / "b", "b", right, [17, 17, 30]),
    )
    assert sorted(joined_df.collect()) == list(
        zip(range(1, 41), left, right, strict=True)
    )
    with pytest.raises(ValueError, match="40 attribute rows with 39"):
        join_by_position(
            spark,
            attributes_path,
            write_input_files(tmp_path / "c", "b", right[1:], []),
        )


def test_scratch_folders_are_created_under_shared_folder(spark):
    first_folder = create_scratch_folder(spark)
    second_folder = create_scratch_folder(spark)
    assert first_folder != second_folder and first_folder.startswith(
        get_shared_folder(spark)
    )
    with temporary_folder(spark) as temp_folder:
        files.write_text(spark, f"{temp_folder}/note", "")
    assert files.exists(spark, first_folder) and not files.exists(spark, temp_folder)


def test_repartition_for_compute_uses_at_least_configured_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    assert (
        "20000"
        in repartition_for_compute(session.range(1), "id")
        ._jdf.queryExecution()
        .logical()
        .toString()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_jdbc_read_is_partitioned_by_key_range(spark, odd):
    # No database is available, so a mock session captures the JDBC read options.
    mock_spark = MagicMock()
    mock_options = mock_spark.read.format.return_value.options
    mock_options.return_value.load.side_effect = [
        create_small_df(spark, [(3, 90)], "lo int, hi int"),
        odd["cohorts"],
    ]
    assert_same_rows(
        Database(mock_spark, "jdbc:made-up", connections=4)["cohorts"], odd["cohorts"]
    )
    expected_options = {
        "partitionColumn": "cohort_id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert expected_options.items() <= mock_options.call_args.kwargs.items()


@pytest.mark.parametrize(("truncate", "mode"), [(False, "append"), (True, "overwrite")])
def test_jdbc_write_selects_only_target_table_columns(truncate, mode):
    mock_spark = MagicMock()
    mock_df = MagicMock(columns=["alert_id", "message", "prediction_id"])
    mock_spark.read.format().options().load().columns = [
        "alert_id",
        "message",
        "created_at",
    ]
    mock_writer = mock_df.select.return_value.write.format.return_value
    mock_writer.options.return_value = mock_writer
    Database(mock_spark, "jdbc:made-up").write("alerts", mock_df, truncate=truncate)
    mock_df.select.assert_called_once_with("alert_id", "message")
    mock_writer.mode.assert_called_once_with(mode)
    assert mock_writer.options.call_args_list[0].kwargs["truncate"] == truncate
