"""The command line: ``python -m flowguard <command>``, or ``spark-submit`` of ``flowguard/__main__.py``."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from flowguard.detectors.boosting import FULL_SCHEDULE, SHORT_SCHEDULE
from flowguard.detectors.boosting_steps import BoostingSettings
from flowguard.operators.split import with_split
from flowguard.plans import (
    end_to_end,
    ingest,
    maintenance,
    metric_warehouse,
    rebuild,
    scoring,
    training,
)
from flowguard.session import build_session
from flowguard.sources.metric_exports import read_export_folder
from flowguard.sources.store import TableStore
from flowguard.sources.uploads import stream_uploads
from flowguard.streaming import detection
from flowguard.streaming import ingest as streaming_ingest

Arguments = argparse.Namespace

_SHOWN_ROWS, _SHOWN_COLUMNS = 50, 9


def load_captures(store: TableStore, args: Arguments) -> None:
    """Stage the new capture files in a folder."""
    ingest.load_capture_folder(store, args.folder)


def rebuild_warehouse(store: TableStore, args: Arguments) -> None:
    """Rebuild the flat table and the star schema from staging."""
    staged = (
        store.spark.read.parquet(args.staging)
        if args.staging
        else ingest.read_committed(store)
    )
    rebuild.rebuild(store, staged, args.stage or rebuild.STAGES)


def merge(store: TableStore, args: Arguments) -> None:
    """Add a batch of clean flows, and any new members, to the star schema."""
    flows = _load_flows(store, args, "record_id")
    maintenance.upsert_dimensions(store, flows)
    maintenance.merge_flows(store, flows, rebuild.read_dimensions(store), "record_id")


def reload_day(store: TableStore, args: Arguments) -> None:
    """Replace one capture session's facts with a corrected delivery."""
    maintenance.reload_day(
        store,
        _load_flows(store, args, "record_id"),
        rebuild.read_dimensions(store),
        args.day,
        "record_id",
    )


def export(store: TableStore, args: Arguments) -> None:
    """Extract a table to CSV."""
    maintenance.export_table(
        store.read(args.table),
        TableStore(store.spark, args.target),
        f"{args.table}.csv",
    )


def train(store: TableStore, args: Arguments) -> DataFrame:
    """Train and evaluate the detectors, save their models and export their metrics."""
    run = training.RunFolders.within(store, args.run_id)
    flat_table = _load_flows(store, args, "flow_id")
    if args.detector == "all":
        return training.train_all(run, flat_table, _build_training_options(store, args))
    flows, _ = training.labelled_flows(flat_table)
    job, target = {
        "signatures": (training.run_signatures, "label"),
        "anomaly": (training.run_anomaly_detector, "binary_label"),
        "classifier": (training.run_classifier, "label"),
    }[args.detector]
    return job(
        run, with_split(flows, target), _build_training_options(store, args)
    ).summary


def score(store: TableStore, args: Arguments) -> DataFrame:
    """Score a CSV upload with a run's saved models, and write the verdict reports."""
    models = training.RunFolders.within(store, args.run_id).models
    preview = scoring.score_csv(
        args.upload, models, TableStore(store.spark, args.reports), args.tuned_rules
    )
    return preview.drop(*preview.columns[_SHOWN_COLUMNS:])


def load_metrics(store: TableStore, args: Arguments) -> DataFrame:
    """Load all runs' metric exports into the dashboard's fact tables."""
    lines = read_export_folder(
        store.spark, args.exports or store.path(training.EXPORTS_FOLDER)
    )
    return metric_warehouse.load_all(store, lines, rebuild.read_labels(store)).orderBy(
        "run_id", "table_name"
    )


def run_all(store: TableStore, args: Arguments) -> DataFrame:
    """Load, rebuild, train and load the metrics; repeat the command to resume a stopped run."""
    return end_to_end.run_all(
        store, args.folder, args.run_id, _build_boosting_settings(args)
    )


def stream(store: TableStore, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    spark = store.spark
    models = training.RunFolders.within(store, args.run_id).models
    if args.csv and args.job == "score":
        detection.start_upload_scoring(
            args.folder, models, store, every=args.every
        ).awaitTermination()
        return
    if args.csv:
        source = stream_uploads(spark, args.folder)
    else:
        source = spark.readStream.schema(
            spark.read.parquet(args.folder).schema
        ).parquet(args.folder)
    jobs = {
        "captures": lambda: streaming_ingest.start_capture_load(
            source, store, every=args.every
        ),
        "deduplicate": lambda: streaming_ingest.start_deduplication(
            source, store, every=args.every
        ),
        "facts": lambda: streaming_ingest.start_fact_load(
            _with_id_column(source, "record_id"),
            rebuild.read_dimensions(store),
            store,
            "record_id",
            every=args.every,
        ),
        "alerts": lambda: detection.start_alert_counts(source, store, every=args.every),
        "score": lambda: detection.start_cascade_scoring(
            source, models, store, every=args.every
        ),
        "metrics": lambda: detection.start_model_metrics(
            source, store, every=args.every
        ),
    }
    jobs[args.job]().awaitTermination()


def query(store: TableStore, args: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of tables, and store its result under its name."""
    return store.write(
        f"results/{args.query.__name__}", args.query(store.spark, args.folder)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowguard",
        description="Network-flow warehousing and intrusion detection.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(handler: Callable) -> Callable:
        command = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(handler=handler)
        command.add_argument(
            "--store",
            required=True,
            help="the folder that holds all tables, models and exports",
        )
        if handler in (train, score, run_all, stream):
            command.add_argument(
                "--run-id", type=int, default=1, help="the training run (default: 1)"
            )
        if handler in (train, run_all):
            command.add_argument(
                "--short",
                action="store_true",
                help="boost for 40 larger rounds instead of 300",
            )
            command.add_argument(
                "--rounds", type=int, help="boost for this many rounds"
            )
        return command.add_argument

    add(load_captures)("folder")
    add(run_all)("folder")
    add(merge)("flows", help="a Parquet table with the columns of the flat table")
    add(load_metrics)(
        "--exports",
        help="a folder of run_id=<n> folders (default: the store's own exports)",
    )

    option = add(rebuild_warehouse)
    option(
        "--stage",
        action="append",
        choices=rebuild.STAGES,
        help="run only this stage; may be repeated",
    )
    option("--staging", help="a Parquet staging table (default: the loaded captures)")

    option = add(reload_day)
    option("day")
    option("flows", help="a Parquet table with the columns of the flat table")

    option = add(export)
    option("table")
    option("target", help="the folder in which <table>.csv is replaced")

    option = add(train)
    option(
        "--flows", help="a Parquet table to train on (default: the store's flat table)"
    )
    option(
        "--detector",
        choices=("all", "signatures", "anomaly", "classifier"),
        default="all",
    )
    option("--balancing", choices=training.BALANCING_METHODS, default="borderline")
    option(
        "--contamination",
        type=float,
        help="the share of train flows that the anomaly detector should flag",
    )

    option = add(score)
    option(
        "upload", help="a CSV file, or a folder of CSV files, each with its own header"
    )
    option("reports", help="the folder for the reports")
    option(
        "--tuned-rules",
        action="store_true",
        help="use the run's tuned rule thresholds instead of the defaults",
    )

    option = add(query)
    option(
        "query",
        type=_ready_made_query,
        help="module and name, such as cleaning.cast_failure_profile",
    )
    option("folder")

    option = add(stream)
    option(
        "job",
        choices=("captures", "deduplicate", "facts", "alerts", "score", "metrics"),
    )
    option(
        "folder",
        help="a folder of Parquet files; it must hold one already, which gives the schema",
    )
    option(
        "--csv",
        action="store_true",
        help="the files are CSV; to be scored, each may have its own header",
    )
    option(
        "--every",
        help="keep polling at this interval, such as '30 seconds' (default: stop when caught up)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowguard").setLevel(logging.INFO)
    result = args.handler(TableStore(build_session(), args.store), args)
    if result is not None:
        result.show(_SHOWN_ROWS, truncate=False)


def _ready_made_query(name: str) -> Callable:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"flowguard.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from None


def _load_flows(store: TableStore, args: Arguments, id_column: str) -> DataFrame:
    return _with_id_column(
        (
            store.spark.read.parquet(args.flows)
            if args.flows
            else store.read(rebuild.FLAT_TABLE)
        ),
        id_column,
    )


def _with_id_column(flows: DataFrame, id_column: str) -> DataFrame:
    """A flow's id is called ``record_id`` in the warehouse and ``flow_id`` by the detectors."""
    return flows.withColumnsRenamed(dict.fromkeys(("record_id", "flow_id"), id_column))


def _build_boosting_settings(args: Arguments) -> BoostingSettings:
    schedule = SHORT_SCHEDULE if args.short else FULL_SCHEDULE
    return replace(schedule, rounds=args.rounds) if args.rounds else schedule


def _build_training_options(
    store: TableStore, args: Arguments
) -> training.TrainingOptions:
    classes = maintenance.ensure_report_classes(store)
    return training.TrainingOptions(
        _build_boosting_settings(args), args.balancing, args.contamination, classes
    )
