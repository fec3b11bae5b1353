"""CLI for running a query, a job on existing files, a single stage of the end-to-end job or a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapforge.catalog import QUERIES
from lapforge.keys import Seasons
from lapforge.paths import exists
from lapforge.plans.archive.analysis import prepare_csv_archive
from lapforge.plans.feed.ingest import ingest_responses
from lapforge.plans.results import end_to_end, from_csv
from lapforge.plans.results.publication import publish_results
from lapforge.plans.timing.reimport import (
    ExportTableNames,
    build_features_from_export,
    join_exported_sessions,
)
from lapforge.plans.timing.sessions import FEATURE_SESSIONS, SessionSelection
from lapforge.runtime import build_session, materialize, scratch_space
from lapforge.sources.csv_files import COMPRESSIONS, write_csv
from lapforge.sources.csv_scans import FILE_ORDER
from lapforge.sources.imports import find_import_defects, import_table
from lapforge.sources.schemas import SCHEMAS
from lapforge.sources.session_store import LAYOUTS, SessionStore
from lapforge.sources.tables import read_table, union_saved_tables, write_parquet
from lapforge.streaming.inputs import stream_table
from lapforge.streaming.results import PitSummaryJob, RaceResultsJob
from lapforge.streaming.timing import (
    SessionFeaturesJob,
    LapTelemetryJob,
    LeaderboardJob,
    TelemetryWindowJob,
)

_WRITERS = {"parquet": write_parquet, "csv": write_csv}
_STREAM_JOBS = {
    "features": SessionFeaturesJob,
    "results": RaceResultsJob,
    "leaderboard": LeaderboardJob,
    "minutes": TelemetryWindowJob,
    "lap_telemetry": LapTelemetryJob,
    "pit_summary": PitSummaryJob,
}
_INPUT_HELP = "the folder that holds the input tables"
_OUTPUT_HELP = "the folder for the tables that the job saves"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lapforge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "input" in args and not exists(spark, args.input):
        raise SystemExit(f"{args.input} does not exist")
    with scratch_space(spark):
        args.command(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapforge", description="Motor-racing data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run", help="run a query; 'run --help' lists them all"
    )
    run_parser.set_defaults(command=_run_query)
    queries = run_parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        _add_query_options(
            queries.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            query,
        )

    stage_parser = subparsers.add_parser(
        "stage", help="run one stage of feed_to_training_table alone"
    )
    stage_parser.set_defaults(command=_run_stage)
    stages = stage_parser.add_subparsers(dest="stage", required=True)
    for name in ("feed", "features", "table"):
        subparser = stages.add_parser(name)
        if name != "table":
            subparser.add_argument("--input", required=True, help=_INPUT_HELP)
        if name == "features":
            _add_season_option(subparser, FEATURE_SESSIONS.seasons)
        subparser.add_argument(
            "--output", required=True, help="the folder that the stages share"
        )

    _add_csv_jobs(
        subparsers.add_parser(
            "csv", help="run a job on CSV files that are already there"
        )
    )
    _add_table_jobs(subparsers)

    stream_parser = subparsers.add_parser(
        "stream", help="start or resume a streaming job"
    )
    stream_parser.set_defaults(command=_run_stream)
    jobs = stream_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_class in _STREAM_JOBS.items():
        subparser = jobs.add_parser(
            name, help=inspect.getdoc(job_class).splitlines()[0]
        )
        subparser.add_argument(
            "--input",
            required=True,
            help=f"{_INPUT_HELP}; files arrive in <table>.parquet/",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for the job's tables and progress",
        )
        subparser.add_argument(
            "--interval",
            help="such as '1 minute'; without it the job stops when it has caught up",
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files of each input that one batch takes",
        )
        if job_class is SessionFeaturesJob:
            _add_session_options(subparser, FEATURE_SESSIONS)
    return parser


def _add_job_parser(
    jobs: argparse.Action,
    name: str,
    command: Callable,
    input_help: str,
    output_help: str = _OUTPUT_HELP,
) -> argparse.ArgumentParser:
    parser = jobs.add_parser(name, help=inspect.getdoc(command))
    parser.set_defaults(command=command)
    parser.add_argument("--input", required=True, help=input_help)
    parser.add_argument("--output", required=True, help=output_help)
    return parser


def _add_csv_jobs(parser: argparse.ArgumentParser) -> None:
    add_job = partial(
        _add_job_parser, parser.add_subparsers(required=True, metavar="JOB")
    )
    training_parser = add_job(
        "training_table",
        _build_model_table_from_csv,
        "the folder that ingest_results_feed filled",
    )
    training_parser.add_argument(
        "--features",
        help=f"the feature CSV; default: {from_csv.FEATURE_TABLE} in that folder",
    )
    extend_parser = add_job("extend", _extend_seasons, _INPUT_HELP)
    extend_parser.add_argument(
        "--features", required=True, help="the feature CSV to resume from and add to"
    )
    _add_season_option(extend_parser, FEATURE_SESSIONS.seasons)
    archive_parser = add_job(
        "archive",
        _prepare_archive,
        "the folder with constructor_results.csv, races.csv and drivers.csv",
    )
    _add_strict_option(archive_parser)
    sessions_parser = add_job("sessions", _join_sessions, "the folder of a raw export")
    features_parser = add_job(
        "features", _build_features_from_export, "the folder of a raw export"
    )
    _add_session_options(features_parser, FEATURE_SESSIONS)
    for subparser, table_names in (
        (sessions_parser, ExportTableNames()),
        (features_parser, ExportTableNames()[:2]),
    ):
        for name in table_names:
            subparser.add_argument(
                f"--{name}",
                default=name,
                help="that table's file or folder; default: %(default)s",
            )


def _add_table_jobs(subparsers: argparse.Action) -> None:
    add_job = partial(_add_job_parser, subparsers)
    _add_season_option(
        add_job("responses", _ingest_responses, "a folder with one file per response")
    )

    import_parser = add_job(
        "import", _run_import, "a CSV file, or a folder of them", _INPUT_HELP
    )
    import_parser.add_argument("table", choices=SCHEMAS)
    import_parser.add_argument(
        "--load-no",
        type=int,
        help="load a timing table into a session store, under this number",
    )
    import_parser.add_argument(
        "--defects",
        metavar="PATH",
        help="save the misshapen records and unreadable values there",
    )
    import_parser.add_argument(
        "--strict", action="store_true", help="import nothing if there is such a defect"
    )
    _add_strict_option(import_parser)

    store_parser = add_job(
        "store", _load_store, _INPUT_HELP, "the folder of the session store"
    )
    _add_season_option(store_parser)
    store_parser.add_argument(
        "--load-no",
        type=int,
        required=True,
        help="the number that the loaded rows are marked with",
    )
    store_parser.add_argument(
        "--buckets", type=int, help="for a new store; default: the cores of the cluster"
    )

    publish_parser = add_job("publish", _publish_results, _INPUT_HELP)
    publish_parser.add_argument(
        "--attempt-no",
        type=int,
        default=1,
        help="the number that the rows are marked with",
    )

    stack_parser = subparsers.add_parser("stack", help=inspect.getdoc(_stack_tables))
    stack_parser.set_defaults(command=_stack_tables)
    stack_parser.add_argument(
        "tables",
        nargs="+",
        metavar="PATH",
        help="a Parquet table; each row is marked with its path",
    )
    stack_parser.add_argument(
        "--output", required=True, help="where to save the stacked table"
    )


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add the CLI options that match the query function's signature."""
    parameters = inspect.signature(query).parameters
    parser.add_argument("--input", required=True, help=_INPUT_HELP)
    if "output_dir" in parameters:
        parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    if "seasons" in parameters:
        _add_season_option(parser, parameters["seasons"].default)
    if "sessions" in parameters:
        _add_session_options(parser, parameters["sessions"].default)
    if "runs" in parameters:
        parser.add_argument(
            "--as-of", help="see only the laps received before this time"
        )
    if "delivery" in parameters:
        parser.add_argument(
            "--delivery",
            help="a name under which these laps count once; default: from their rows",
        )
    if "features" in parameters:
        parser.add_argument(
            "--features",
            help="a saved feature table, Parquet or CSV, in place of the telemetry",
        )
    if "model" in parameters:
        parser.add_argument(
            "--model", help="a saved model to score with, in place of fitting one"
        )
    if "compression" in parameters:
        parser.add_argument(
            "--compression",
            choices=COMPRESSIONS,
            help="default: gzip beyond about a million rows",
        )
    if "strict_dates" in parameters:
        _add_strict_option(parser)
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="a new folder for the rows; without it the first are shown",
    )
    parser.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="the format for --save"
    )


def _add_strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict-dates",
        action="store_true",
        help="fail on a bad date instead of reading it as null",
    )


def _add_season_option(
    parser: argparse.ArgumentParser, default: Seasons | None = None
) -> None:
    help_text = (
        f"default: {default.first} to {default.last}" if default else "default: all"
    )
    parser.add_argument(
        "--seasons",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        default=default,
        help=help_text,
    )


def _add_session_options(
    parser: argparse.ArgumentParser, default: SessionSelection
) -> None:
    _add_season_option(parser, default.seasons)
    parser.add_argument(
        "--session-types",
        nargs="+",
        default=list(default.types),
        help="default: %(default)s",
    )


def _get_session_choice(args: argparse.Namespace) -> SessionSelection:
    return SessionSelection(Seasons(*args.seasons), tuple(args.session_types))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.save and exists(spark, args.save):
        raise SystemExit(f"{args.save} already exists")
    passthrough_args = ("delivery", "features", "model", "compression", "strict_dates")
    query_kwargs = {
        name: getattr(args, name) for name in passthrough_args if name in args
    }
    if "output" in args:
        query_kwargs["output_dir"] = args.output
    if "session_types" in args:
        query_kwargs["sessions"] = _get_session_choice(args)
    elif "seasons" in args:
        query_kwargs["seasons"] = Seasons(*args.seasons)
    if "as_of" in args:
        query_kwargs["runs"] = [args.as_of]
    result_df = QUERIES[args.query](spark, args.input, **query_kwargs)
    if args.save:
        _WRITERS[args.format](result_df, args.save)
    else:
        result_df.show()


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.stage == "feed":
        end_to_end.save_feed_tables(spark, args.input, args.output)
    elif args.stage == "features":
        end_to_end.save_feature_table(
            spark, args.input, args.output, Seasons(*args.seasons)
        )
    else:
        end_to_end.save_modelling_table(spark, args.output)


def _build_model_table_from_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the modelling table from ingested tables and saved features."""
    from_csv.training_table_from_csv(
        spark, args.input, f"{args.output}/training_table", args.features
    )


def _extend_seasons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a feature CSV for the selected seasons and build their modelling table."""
    seasons = Seasons(*args.seasons)
    from_csv.backfill_seasons(
        spark, args.input, args.features, seasons, f"{args.output}/training_table"
    )


def _prepare_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare the results archive for analysis."""
    prepare_csv_archive(
        spark, args.input, f"{args.output}/prepared_results", args.strict_dates
    )


def _join_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join exported laps with their telemetry and weather."""
    names = ExportTableNames(args.laps, args.telemetry, args.weather)
    write_parquet(
        join_exported_sessions(spark, args.input, names),
        f"{args.output}/joined_laps",
        unless_empty=True,
    )


def _build_features_from_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive the session features from exported laps and telemetry."""
    path = f"{args.output}/{from_csv.FEATURE_TABLE}"
    build_features_from_export(
        spark,
        args.input,
        path,
        ExportTableNames(args.laps, args.telemetry),
        _get_session_choice(args),
    )


def _ingest_responses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw response files into the feed tables and write a per-file report."""
    report_df = ingest_responses(
        spark, args.input, args.output, args.seasons and Seasons(*args.seasons)
    )
    write_csv(report_df, f"{args.output}/response_files")


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import CSV files as an input table."""
    if args.defects or args.strict:
        _report_defects(spark, args)
    if args.load_no is None:
        imported_df = import_table(
            spark, args.input, args.table, strict_dates=args.strict_dates
        )
        imported_df.write.parquet(f"{args.output}/{args.table}.parquet")
    elif args.table in LAYOUTS:
        SessionStore(spark, args.output).load_csv(
            args.load_no, args.table, args.input, args.strict_dates
        )
    else:
        raise SystemExit(f"A session store holds only {', '.join(LAYOUTS)}")


def _report_defects(spark: SparkSession, args: argparse.Namespace) -> None:
    defects_df = materialize(find_import_defects(spark, args.input, args.table))
    if args.defects:
        write_parquet(defects_df, args.defects)
    if args.strict and (defect := defects_df.orderBy(*FILE_ORDER, "column").first()):
        location = (
            f"{defect.column} of {defect.origin.file}"
            if defect.column
            else defect.origin.file
        )
        raise SystemExit(
            f"Nothing was imported. Defect 1 of {defects_df.count()}: {defect.text!r} in {location}"
        )


def _load_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the selected seasons into a session store, skipping tables missing from the input."""
    table_names = [
        name for name in LAYOUTS if exists(spark, f"{args.input}/{name}.parquet")
    ]
    if not table_names:
        raise SystemExit(f"{args.input} holds none of {', '.join(LAYOUTS)}")
    season_filter = Seasons(*args.seasons).condition() if args.seasons else "true"
    tables = {
        name: read_table(spark, args.input, name).filter(season_filter)
        for name in table_names
    }
    SessionStore(spark, args.output, args.buckets).load(args.load_no, **tables)


def _publish_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the published cleaned results, unless the input contains an invalid date."""
    publish_results(
        read_table(spark, args.input, "race_results"), args.output, args.attempt_no
    )


def _stack_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Union tables whose columns and types may differ."""
    union_saved_tables(spark, {path: path for path in args.tables}, args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if _STREAM_JOBS[args.job] is SessionFeaturesJob:
        job = SessionFeaturesJob(
            spark, args.output, args.input, _get_session_choice(args)
        )
    else:
        job = _STREAM_JOBS[args.job](spark, args.output)
    streams = [
        stream_table(spark, args.input, name, args.files_per_batch)
        for name in job.sources
    ]
    job.start(*streams, interval=args.interval).awaitTermination()
    job.result().show()
