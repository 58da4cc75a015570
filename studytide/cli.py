"""Command-line interface. Run ``python -m studytide COMMAND``, or pass the same arguments to ``spark-submit``."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import PLATFORM
from studytide.errors import MissingInputError, NoDataError, SourceMismatchError
from studytide.functions.risk import DEFAULT_THRESHOLD
from studytide.functions.sql import register_functions
from studytide.jobs import (
    deletion,
    features,
    forecasting,
    full_runs,
    loading,
    monitoring,
    records,
    scoring,
    serving,
    training,
    updating,
)
from studytide.jobs.project import Project
from studytide.models.dropout import load_training_history
from studytide.models.explanation import explain
from studytide.models.forecasting import HORIZON_WEEKS
from studytide.models.training import Search
from studytide.operators.cohorts import METRICS
from studytide.operators.drift import BASELINE_WEEKS
from studytide.operators.weekly import latest_week, weekly_measures
from studytide.plans.catalogue import discover_queries
from studytide.session import build_session
from studytide.sources import schemas
from studytide.sources.csv_files import read_csv
from studytide.sources.database import Database
from studytide.sources.dataset import Dataset
from studytide.sources.feature_store import read_features
from studytide.sources.warehouse import LAYOUTS
from studytide.streaming import events, risk
from studytide.streaming.base import read_parquet_stream

log = logging.getLogger(__name__)

Command = Callable[[Project, Namespace], None]

OPTIONS = {
    "--input": {"required": True, "help": "folder to read from"},
    "--output": {"help": "folder to write to, if not the usual one in the project"},
    "--source": {"choices": features.SOURCES, "default": PLATFORM},
    "--features": {"help": "feature store to read, if not the project's for --source"},
    "--weeks-back": {
        "type": int,
        "default": 0,
        "help": "weeks before the newest to keep; 0 keeps all",
    },
    "--week": {
        "type": date.fromisoformat,
        "help": "a Monday as YYYY-MM-DD; by default the latest week",
    },
    "--trials": {
        "type": int,
        "default": Search().trials,
        "help": "tree settings to try",
    },
    "--max-trees": {
        "type": int,
        "default": Search().max_trees,
        "help": "trees that a trial may grow to",
    },
    "--min-gain": {
        "type": float,
        "default": Search().min_gain,
        "help": "share of the loss that a tree must remove",
    },
    "--run-id": {
        "help": "name of a saved model; by default the newest, as version 'local'"
    },
    "--k": {"type": int, "default": 0, "help": "number of profiles; 0 picks the best"},
    "--truncate": {
        "action": "store_true",
        "help": "first empty the tables, and all that refer to them",
    },
    "--no-write": {
        "action": "store_true",
        "help": "report the scores but store nothing",
    },
    "--students": {"help": "CSV with a student_id column"},
    "--cohorts": {"help": "CSV with a cohort_id column"},
    "--modules": {"help": "CSV with a module_id column"},
    "--alerts": {"required": True, "help": "CSV with an alert_id column"},
    "--by": {"required": True, "help": "who resolves the alerts"},
    "--within-cohorts": {
        "action": "store_true",
        "help": "take peers from the student's own cohort only",
    },
    "--cohort": {"type": int, "help": "a cohort_id"},
    "--student": {"type": int, "help": "a student_id"},
    "--metric": {"choices": list(METRICS)},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--horizon": {"type": int, "default": HORIZON_WEEKS, "help": "weeks to forecast"},
    "--backtest": {
        "action": "store_true",
        "help": "also measure the errors at rolling cut-offs",
    },
    "--baseline-weeks": {"type": int, "default": BASELINE_WEEKS},
    "--threshold": {"type": float, "default": DEFAULT_THRESHOLD},
    "--stage": {
        "choices": full_runs.PLATFORM_STAGES,
        "help": "run only this stage of the platform",
    },
    "--skip-monitoring": {
        "action": "store_true",
        "help": "leave out the drift and fairness reports",
    },
    "--every": {
        "help": "trigger interval such as '1 minute'; by default stop once caught up"
    },
    "--max-files": {"type": int, "help": "files per micro-batch"},
    "--url": {"required": True, "help": "JDBC URL of the platform's database"},
    "tables": {"nargs": "+", "choices": list(LAYOUTS)},
    "outside_source": {"choices": list(features.EXTERNAL_SOURCES)},
    "job": {
        "choices": [
            "ingest",
            "measures",
            "trends",
            "cohorts",
            "alerts",
            "latest-risk",
            "score",
        ]
    },
    "query": {
        "choices": list(discover_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "Spark SQL over the tables in --input"},
}
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _build_search_config(args: Namespace) -> Search:
    return Search(args.trials, args.max_trees, args.min_gain)


def _parse_parameter(setting: str) -> tuple[str, object]:
    name, _, value = setting.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _read_ids(project: Project, path: str, column: str) -> DataFrame:
    return read_csv(project.spark, path, {column: "bigint"}).dropna()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


@_register_command("load", "--input", "--truncate")
def _load(project: Project, args: Namespace) -> None:
    """Validate the platform's CSV export and load it into the warehouse."""
    loading.load_export(args.input, project.warehouse, truncate=args.truncate)


@_register_command("export", "--input", "--output")
def _export(project: Project, args: Namespace) -> None:
    """Export cohorts, modules, students and events to CSV."""
    loading.export_tables(
        project.spark,
        Dataset(project.spark, args.input),
        args.output or project.raw_dir,
    )


@_register_command("ingest", "outside_source", "--input", "--output")
def _ingest(project: Project, args: Namespace) -> None:
    """Ingest the degree register or distance-learning dataset into student and weekly files."""
    _, ingest = features.EXTERNAL_SOURCES[args.outside_source]
    ingest(Dataset(project.spark, args.input), args.output or project.raw_dir)


@_register_command("features", "--input", "--source", "--weeks-back", "--output")
def _features(project: Project, args: Namespace) -> None:
    """Build a source's feature store; for the platform, also overwrite the weekly table."""
    features.build_features(
        Dataset(project.spark, args.input),
        args.output or project.features_dir,
        args.source,
        weeks_back=args.weeks_back,
        raw_dir=project.raw_dir,
        warehouse=project.warehouse if args.source == PLATFORM else None,
    )


@_register_command("refresh-weeks", "--input", "--weeks-back")
def _refresh_weeks(project: Project, args: Namespace) -> None:
    """Overwrite the weekly table with measures for the trailing weeks."""
    features.refresh_weekly(
        Dataset(project.spark, args.input)["lms_events"],
        project.warehouse,
        args.weeks_back,
    )


@_register_command("merge-weeks", "--input")
def _merge_weeks(project: Project, args: Namespace) -> None:
    """Upsert an event log's weekly aggregates into the weekly table, preserving older history."""
    dataset = Dataset(project.spark, args.input)
    features.upsert_weekly(
        dataset["lms_events"], dataset["students"], project.warehouse
    )


@_register_command("update", "--input", "--run-id")
def _update(project: Project, args: Namespace) -> None:
    """Merge new events, score them with the saved model, and refresh alerts, forecasts and reports."""
    updating.update_platform(
        project, Dataset(project.spark, args.input)["lms_events"], args.run_id
    )


@_register_command(
    "train",
    "--features",
    "--source",
    "--trials",
    "--max-trees",
    "--min-gain",
    "--run-id",
)
def _train(project: Project, args: Namespace) -> None:
    """Tune, train, evaluate and save the dropout model."""
    features_df = project.features(args.features)
    training.train_dropout(
        features_df, project.dropout_dir, _build_search_config(args), args.run_id
    )


@_register_command(
    "tune", "--features", "--source", "--trials", "--max-trees", "--min-gain"
)
def _tune(project: Project, args: Namespace) -> None:
    """Run a hyperparameter search and list every trial, without saving a model."""
    output_dir = f"{project.reports_dir}/tuning"
    training.tune_dropout(
        project.features(args.features), output_dir, _build_search_config(args)
    ).show(args.trials)


@_register_command("models")
def _models(project: Project, args: Namespace) -> None:
    """List the saved dropout models with their hyperparameters and test metrics."""
    print(
        json.dumps(load_training_history(project.spark, project.dropout_dir), indent=2)
    )


@_register_command("profiles", "--features", "--source", "--k")
def _profiles(project: Project, args: Namespace) -> None:
    """Fit and save the profile model, and publish each student's profile assignment."""
    features_df = project.features(args.features)
    project.publish(
        "profiles", training.train_profiles(features_df, project.profiles_dir, args.k)
    )


@_register_command("assign-profiles", "--input", "--students", "--output")
def _assign_profiles(project: Project, args: Namespace) -> None:
    """Assign saved profiles to all students in an event log, or only to the listed students."""
    weekly_df = weekly_measures(Dataset(project.spark, args.input)["lms_events"])
    student_ids_df = (
        _read_ids(project, args.students, "student_id") if args.students else None
    )
    _write_or_show(
        serving.assign_profiles(weekly_df, project.profiles_dir, student_ids_df),
        args.output,
    )


@_register_command("score", "--features", "--week", "--run-id", "--no-write")
def _score(project: Project, args: Namespace) -> None:
    """Score one week and store its predictions, weekly risk and alerts."""
    inputs = (
        project.features(args.features),
        project.dropout_model(args.run_id),
        project.warehouse,
    )
    scoring.score_week(*inputs, week=args.week, write=not args.no_write)


@_register_command("score-request", "--features", "--week", "--students", "--run-id")
def _score_request(project: Project, args: Namespace) -> None:
    """Score one week for the listed students (all by default) and store only the predictions."""
    inputs = (
        project.features(args.features),
        project.dropout_model(args.run_id),
        project.warehouse,
    )
    student_ids_df = (
        _read_ids(project, args.students, "student_id") if args.students else None
    )
    scoring.score_request(*inputs, week=args.week, students=student_ids_df)


@_register_command("score-newest", "--features", "--run-id")
def _score_latest(project: Project, args: Namespace) -> None:
    """Score each student's latest week and store the predictions with their input features."""
    scoring.score_latest(
        project.features(args.features),
        project.dropout_model(args.run_id),
        project.warehouse,
    )


@_register_command("backfill", "--features", "--run-id")
def _backfill(project: Project, args: Namespace) -> None:
    """Rescore every week in the weekly table."""
    scoring.backfill_risk(
        project.features(args.features),
        project.dropout_model(args.run_id),
        project.warehouse,
    )


@_register_command("explain", "--features", "--source", "--week", "--run-id")
def _explain(project: Project, args: Namespace) -> None:
    """Publish the feature contributions to each student's score for one week."""
    features_df = project.features(args.features)
    features_df = features_df.filter(
        F.col("week_start") == (args.week or latest_week(features_df))
    )
    project.publish(
        "explanations", explain(features_df, project.dropout_dir, args.run_id)
    )


@_register_command("resolve", "--alerts", "--by")
def _resolve(project: Project, args: Namespace) -> None:
    """Mark the listed alerts as resolved at the current time."""
    resolution = {
        "resolved_at": F.lit(datetime.now(UTC)),
        "resolved_by": F.lit(args.by),
    }
    records.resolve_alerts(
        project.warehouse,
        _read_ids(project, args.alerts, "alert_id").withColumns(resolution),
    )


@_register_command("delete", "--students", "--cohorts", "--modules")
def _delete(project: Project, args: Namespace) -> None:
    """Delete the listed students, cohorts and modules from all tables."""
    warehouse = project.warehouse
    id_paths = {
        name: getattr(args, name) for name in ("students", "cohorts", "modules")
    }
    delete_keys = {
        name: _read_ids(project, path, *warehouse.table(name).keys)
        for name, path in id_paths.items()
        if path
    }
    deletion.delete_cascading(warehouse, delete_keys, warehouse).show()


@_register_command("recommend", "--features", "--source", "--within-cohorts")
def _recommend(project: Project, args: Namespace) -> None:
    """Publish up to three study habit recommendations per student."""
    features_df = project.features(args.features)
    if args.within_cohorts and project.source != PLATFORM:
        raise SourceMismatchError("Only the platform's students are in its cohorts.")
    if args.within_cohorts:
        project.publish(
            "recommendations",
            serving.recommend_within_cohorts(
                features_df, project.warehouse["students"]
            ),
        )
    else:
        project.publish("recommendations", serving.recommend_by_profile(features_df))


@_register_command("advise", "--cohort", "--student", "--output")
def _advise(project: Project, args: Namespace) -> None:
    """Recommend study habits for one cohort or student, using only that cohort's data."""
    _write_or_show(
        serving.get_recommendations(
            project.warehouse, cohort_id=args.cohort, student_id=args.student
        ),
        args.output,
    )


@_register_command("forecast", "--horizon", "--backtest", "--output")
def _forecast(project: Project, args: Namespace) -> None:
    """Forecast every cohort's engagement and store the forecasts."""
    warehouse = project.warehouse
    output_dir = args.output or project.reports_dir
    forecasting.run_forecasts(
        warehouse, warehouse, output_dir, args.horizon, backtest=args.backtest
    )


@_register_command("charts", "--cohort", "--metric", "--output")
def _charts(project: Project, args: Namespace) -> None:
    """Build chart series of weekly actuals and stored forecasts for cohort metrics."""
    warehouse = project.warehouse
    _write_or_show(
        forecasting.build_forecast_charts(
            warehouse, warehouse, args.cohort, args.metric
        ),
        args.output,
    )


@_register_command("drift", "--features", "--week", "--baseline-weeks", "--output")
def _drift(project: Project, args: Namespace) -> None:
    """Write the drift report for one week, using the weekly table or a given feature store."""
    weekly_df = (
        read_features(project.spark, args.features)
        if args.features
        else project.warehouse["weekly_features"]
    )
    output_dir = args.output or project.reports_dir
    monitoring.report_drift(
        weekly_df,
        project.warehouse["students"],
        output_dir,
        args.week,
        args.baseline_weeks,
    )


@_register_command("fairness", "--week", "--threshold", "--output")
def _fairness(project: Project, args: Namespace) -> None:
    """Write the fairness report for one week."""
    inputs = (
        project.warehouse[name]
        for name in ("predictions", "weekly_features", "students")
    )
    monitoring.report_fairness(
        *inputs, args.output or project.reports_dir, args.week, args.threshold
    )


@_register_command("dashboard", "--output")
def _dashboard(project: Project, args: Namespace) -> None:
    """Publish the dashboard tables."""
    serving.publish_dashboard(project.warehouse, args.output or project.reports_dir)


@_register_command(
    "run-platform", "--input", "--stage", "--trials", "--max-trees", "--min-gain"
)
def _run_platform(project: Project, args: Namespace) -> None:
    """Run the full platform pipeline, from the CSV export to forecasts and reports."""
    full_runs.run_platform(
        project, args.input, only=args.stage, search=_build_search_config(args)
    )


@_register_command(
    "run-source",
    "outside_source",
    "--input",
    "--trials",
    "--max-trees",
    "--min-gain",
    "--skip-monitoring",
)
def _run_source(project: Project, args: Namespace) -> None:
    """Run the full pipeline for an external source, producing models, scores and reports."""
    run_options = {
        "search": _build_search_config(args),
        "skip_monitoring": args.skip_monitoring,
    }
    full_runs.run_source(project, args.input, args.outside_source, **run_options)


@_register_command("stream", "job", "--input", "--every", "--max-files", "--run-id")
def _stream(project: Project, args: Namespace) -> None:
    """Stream new Parquet files from a directory, resuming from the last checkpoint."""
    spark = project.spark
    warehouse = project.warehouse
    stream_dir = f"{project.folder}/streams/{args.job}"
    schema, make_job = {
        "ingest": (schemas.EVENTS, lambda: events.EventIngest(warehouse, stream_dir)),
        "measures": (schemas.EVENTS, lambda: events.WeeklyMeasures(spark, stream_dir)),
        "trends": (schemas.EVENTS, lambda: events.WeeklyTrends(spark, stream_dir)),
        "cohorts": (
            schemas.EVENTS,
            lambda: events.CohortEngagement(spark, stream_dir, warehouse),
        ),
        "alerts": (schemas.PREDICTIONS, lambda: risk.RiskAlerts(warehouse, stream_dir)),
        "latest-risk": (
            schemas.PREDICTIONS,
            lambda: risk.LatestRisk(spark, stream_dir),
        ),
        "score": (
            schemas.FEATURE_STORE,
            lambda: risk.ScoreAndAlert(
                warehouse, stream_dir, project.dropout_dir, args.run_id
            ),
        ),
    }[args.job]
    make_job().start(
        read_parquet_stream(spark, args.input, schema, args.max_files), args.every
    ).awaitTermination()


@_register_command("pull", "tables", "--url")
def _pull(project: Project, args: Namespace) -> None:
    """Overwrite project tables with the corresponding database tables."""
    for name in args.tables:
        project.warehouse.table(name).replace(Database(project.spark, args.url)[name])


@_register_command("push", "tables", "--url", "--truncate")
def _push(project: Project, args: Namespace) -> None:
    """Copy project tables into the corresponding database tables."""
    for name in args.tables:
        Database(project.spark, args.url).write(
            name, project.warehouse[name], truncate=args.truncate
        )


@_register_command("adopt", "tables", "--input")
def _import_tables(project: Project, args: Namespace) -> None:
    """Import existing tables with their history, overwriting the project's tables without validation."""
    for name in args.tables:
        project.warehouse.table(name).replace(Dataset(project.spark, args.input)[name])


@_register_command("compact", "tables")
def _compact(project: Project, args: Namespace) -> None:
    """Compact partitions that appends have fragmented across multiple directories."""
    for name in args.tables:
        project.warehouse.table(name).compact()


@_register_command("superseded")
def _list_superseded(project: Project, args: Namespace) -> None:
    """List superseded project directories that a retention policy can delete."""
    for path in project.superseded():
        print(path)


@_register_command("query", "query", "--input", "--set", "--output")
def _query(project: Project, args: Namespace) -> None:
    """Run a predefined query and show its first rows, or write the full result to a new directory."""
    parameters = dict(map(_parse_parameter, args.set))
    _write_or_show(
        discover_queries()[args.query](project.spark, args.input, **parameters),
        args.output,
    )


@_register_command("sql", "statement", "--input", "--output")
def _sql(project: Project, args: Namespace) -> None:
    """Run SQL with the risk_label, engagement_score and utc_monday functions registered."""
    Dataset(project.spark, args.input).create_views()
    register_functions(project.spark)
    _write_or_show(project.spark.sql(args.statement), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per registered handler, using its docstring as the help text."""
    parser = argparse.ArgumentParser(
        prog="studytide", description="Learning analytics on Apache Spark."
    )
    parser.add_argument(
        "--project", default="data", help="folder of all tables, models and reports"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command. Return exit code 1 if its input is missing, empty or from the wrong source."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("studytide").setLevel(logging.INFO)
    try:
        args.run(
            Project(build_session(), args.project, getattr(args, "source", PLATFORM)),
            args,
        )
    except (MissingInputError, NoDataError, SourceMismatchError) as exc:
        log.error("%s", exc)
        return 1
    return 0
