"""The command line: one subcommand per job, for a scheduler or a person to run.

The exit code is 0 on success, 1 if a blocking data check failed, 2 if the arguments are wrong or a
table or column is missing, and 3 after any other error. A job replaces only its own tables inside
the output folder.
"""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from proofbox.failures import queries as failure_queries
from proofbox.failures.breaker import first_per_day
from proofbox.failures.dispatcher import Dispatcher
from proofbox.failures.events import parse_failure_events, filter_valid_failures
from proofbox.failures.language_model import diagnose_with_language_model
from proofbox.failures.logs import attach_logs
from proofbox.failures.triage import TRIAGE_SOURCES, run_triage
from proofbox.functions.dates import in_period
from proofbox.learning.text import predict_failure_classes
from proofbox.models.lineage import (
    FACT,
    GOLD,
    LAYERS,
    MODELS,
    read_models,
    get_upstream_sources,
)
from proofbox.operators.frames import from_records
from proofbox.plans.backfill import backfill_fact_month
from proofbox.plans.build import (
    BuildFailedError,
    build_layers,
    open_for_sql,
    publish_models,
)
from proofbox.plans.healing import heal_build
from proofbox.plans.ltv_merge import CustomerValueTable
from proofbox.plans.quarantine import build_with_quarantine
from proofbox.plans.renames import read_mapped_sources
from proofbox.plans.scratch import validate_change
from proofbox.quality.audits import layer_reconciliation
from proofbox.repairs import queries as repair_queries
from proofbox.reports import REPORTS
from proofbox.session import get_session
from proofbox.sinks.folders import new_folder, write_table
from proofbox.sinks.warehouse import CI, DEFAULT_CATALOG, PROD, TARGETS, Warehouse
from proofbox.sources.profiling import profile_schemas
from proofbox.sources.readers import (
    MissingColumnsError,
    read_source,
    read_source_stream,
    read_sources,
)
from proofbox.streaming import failures as live_failures
from proofbox.streaming import sales as live_sales

logger = logging.getLogger(__name__)

SHOWN_ROWS, SHOWN_WIDTH = 50, 60
DIMENSIONS = ("silver_customers", "silver_franchises")

# Each streaming job, with the raw tables that it follows and the tables that stand still.
STREAMS = {
    "fact_sales": (live_sales.stream_fact_sales, ["sales_transactions"], DIMENSIONS),
    "franchise_revenue": (
        live_sales.stream_franchise_revenue,
        ["sales_transactions"],
        [],
    ),
    "customer_ltv": (live_sales.stream_customer_ltv, ["sales_transactions"], []),
    "quality_monitor": (
        live_sales.stream_quality_monitor,
        ["sales_transactions"],
        DIMENSIONS,
    ),
    "review_sentiment": (
        live_sales.stream_review_sentiment,
        ["media_customer_reviews"],
        ["silver_franchises"],
    ),
    "first_per_day": (live_failures.stream_first_per_day, ["envelopes"], []),
    "triage": (
        live_failures.stream_triage,
        ["envelopes"],
        ["primary_logs", "log_lines"],
    ),
    "failure_bursts": (live_failures.stream_failure_bursts, ["envelopes"], []),
    "failure_response": (
        live_failures.stream_failure_response,
        ["envelopes", "incidents"],
        [],
    ),
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.output, args.target, args.base_schema, args.catalog)


def _load_sources_and_warehouse(
    spark: SparkSession, args: argparse.Namespace, models: Sequence[str] = tuple(MODELS)
) -> tuple[dict[str, DataFrame], Warehouse]:
    """The raw tables of some models, read through the warehouse's renames; and the warehouse."""
    warehouse = _create_warehouse(spark, args)
    return (
        read_mapped_sources(args.location, warehouse, get_upstream_sources(models)),
        warehouse,
    )


def _write_or_show(
    rows: DataFrame, folder: str | None, name: str, file_format: str
) -> None:
    """Store all rows under ``name`` in ``folder``, or without a folder show the first ones."""
    if folder:
        rows.write.mode("overwrite").format(file_format).save(f"{folder}/{name}")
    else:
        rows.show(SHOWN_ROWS, truncate=SHOWN_WIDTH)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and check silver, and only then replace and check gold."""
    sources, warehouse = _load_sources_and_warehouse(spark, args)
    result = build_layers(sources, warehouse, args.layers, args.as_of)
    result.report().show(SHOWN_ROWS, truncate=False)
    result.raise_on_failure()


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set aside the rows that block the build, and build gold from the rest."""
    sources, warehouse = _load_sources_and_warehouse(spark, args)
    result = build_with_quarantine(sources, warehouse, args.as_of)
    result.model_report().show(SHOWN_ROWS, truncate=False)
    result.raise_on_failure()


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Trial-build a changed model and all that is built on it, in scratch schemas."""
    result = validate_change(
        args.location, _create_warehouse(spark, args), args.model, args.as_of
    )
    result.model_report().show(SHOWN_ROWS, truncate=False)
    result.raise_on_failure()


def heal(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily build; if columns were renamed upstream, map them, validate and rerun."""
    healing = heal_build(args.location, _create_warehouse(spark, args), args.as_of)
    logger.info("The build ended as %s", healing.final_status)
    if healing.build is None:
        raise BuildFailedError(healing.diagnosis)
    healing.build.raise_on_failure()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one month of the fact table, or without --month all of it."""
    sources, warehouse = _load_sources_and_warehouse(spark, args, [FACT])
    if args.month:
        backfill_fact_month(sources, warehouse, args.month)
    else:
        publish_models([MODELS[FACT]], sources, warehouse)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on the silver views and the warehouse's tables."""
    open_for_sql(*_load_sources_and_warehouse(spark, args))
    _write_or_show(spark.sql(args.query), args.results, "query", args.format)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Trace rows and revenue from the raw sales to the stored fact and monthly mart."""
    sources, warehouse = _load_sources_and_warehouse(
        spark, args, ["silver_transactions"]
    )
    stored = [
        warehouse.table(name, GOLD) for name in (FACT, "gold_franchise_performance")
    ]
    traced = layer_reconciliation(sources["sales_transactions"], *stored).orderBy(
        "is_balanced"
    )
    _write_or_show(traced, args.results, "reconciliation", args.format)


def profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe, count and preview every table and view of some schemas."""
    sources, warehouse = _load_sources_and_warehouse(spark, args)
    open_for_sql(sources, warehouse)
    previews = (
        f"{args.results}/previews" if args.results else new_folder(spark, "previews")
    )
    described = profile_schemas(warehouse, args.schemas, previews)
    _write_or_show(described, args.results, "profile", args.format)


def merge_ltv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one load of sales into the stored lifetime-value table."""
    sales = read_models(
        spark, args.sales_location or args.location, "silver_transactions"
    )
    dimensions = read_models(spark, args.location, *DIMENSIONS)
    if not CustomerValueTable(spark, args.output).merge(
        args.load_id, *sales, *dimensions
    ):
        logger.info("Load %s was applied before; nothing changed", args.load_id)


def publish_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace an outbox with an event envelope for every failed task."""
    failure_queries.publish_failure_events(spark, args.location, args.output)


def dispatch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Claim each failing task's daily slot, and record one repair launch per claim."""
    envelopes = read_source(spark, "envelopes", args.location)
    Dispatcher(spark, args.output).run(envelopes, args.start, args.end)


def release_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge expired claims, and reset others so that their tasks get another repair."""
    keys = from_records(spark, [(key,) for key in args.reset], "attempt_key string")
    Dispatcher(spark, args.ledger).release_claims(args.at or datetime.now(UTC), keys)


def triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Diagnose admitted failures, and replace the repair and escalation queues."""
    run_triage(spark, args.location, args.output, args.start, args.end)


def diagnose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Have a language model or a trained classifier diagnose the admitted failures' logs."""
    envelopes, primary, archive = read_sources(
        spark, args.location, TRIAGE_SOURCES
    ).values()
    arrivals = envelopes.filter(in_period("ts", args.start, args.end))
    admitted = first_per_day(filter_valid_failures(parse_failure_events(arrivals)))
    if args.classifier:
        diagnoses = predict_failure_classes(admitted, primary, archive, args.classifier)
    else:
        logs = attach_logs(admitted, primary, archive)
        diagnoses = diagnose_with_language_model(logs, args.completer)
    write_table(diagnoses, args.output, "diagnoses")


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the JSON audit records of all repairs."""
    write = (
        repair_queries.incident_record if args.whole else repair_queries.incident_audit
    )
    write(spark, args.location, args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table up to date with the files that land in the raw tables' folders."""
    make_job, followed, standing = STREAMS[args.name]
    streams = [
        read_source_stream(spark, t, f"{args.location}/{t}.parquet") for t in followed
    ]
    job = make_job(*streams, *read_models(spark, args.location, *standing), args.output)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a report, or store all of it."""
    artifacts = args.output and f"{args.output}/{args.name}_artifacts"
    rows = REPORTS[args.name].run(spark, args.location, args.dates, artifacts)
    _write_or_show(rows, args.output, args.name, args.format)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="proofbox", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, output: str | None, names: Sequence[str] = (), **options
    ):
        sub = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            **options,
        )
        sub.set_defaults(job=job)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        sub.add_argument(
            "location", help="folder of the raw tables, or catalog:<schema>"
        )
        if output:
            sub.add_argument("output", help=output)
        return sub

    def warehouse_command(
        job: Callable, targets: Sequence[str] = TARGETS, dated: bool = True
    ):
        sub = command(job, "root folder of the warehouse")
        sub.add_argument(
            "--target", choices=targets, default=PROD if PROD in targets else CI
        )
        sub.add_argument(
            "--base-schema", help="what the scratch schemas' names begin with"
        )
        sub.add_argument(
            "--catalog", default=DEFAULT_CATALOG, help="a set of schemas kept apart"
        )
        if dated:
            sub.add_argument(
                "--as-of", type=date.fromisoformat, help="default: today in UTC"
            )
        return sub

    def reading_command(job: Callable):
        sub = warehouse_command(job, dated=False)
        sub.add_argument(
            "--output", dest="results", help="folder in which to store all rows"
        )
        sub.add_argument(
            "--format", default="parquet", help="any format that Spark writes"
        )
        return sub

    def daily_command(job: Callable, output: str):
        sub = command(job, output)
        sub.add_argument(
            "--start", type=date.fromisoformat, help="first UTC day; default: all"
        )
        sub.add_argument(
            "--end", type=date.fromisoformat, help="UTC day to stop before"
        )
        return sub

    warehouse_command(build).add_argument(
        "--layers", nargs="+", choices=LAYERS, default=LAYERS
    )
    warehouse_command(quarantine)
    warehouse_command(validate, [CI]).add_argument(
        "--model", choices=MODELS, help="default: all"
    )
    warehouse_command(backfill, dated=False).add_argument(
        "--month", type=_month, help="yyyy-mm"
    )
    warehouse_command(heal)
    reading_command(sql).add_argument("query", help="a Spark SQL query")
    reading_command(reconcile)
    reading_command(profile).add_argument("schemas", nargs="+", help="names of schemas")

    sub = command(merge_ltv, "folder of the table")
    sub.add_argument(
        "--load-id", required=True, help="a load with a known id is skipped"
    )
    sub.add_argument(
        "--sales-location", help="where the load's sales are, if not at location"
    )

    command(publish_events, "folder to hold the outbox")
    sub = command(dispatch, "folder of the ledger, launches, refusals and rejects")
    sub.add_argument(
        "--start", type=datetime.fromisoformat, help="first arrival time, in UTC"
    )
    sub.add_argument(
        "--end", type=datetime.fromisoformat, help="arrival time to stop before"
    )
    sub = commands.add_parser("release-claims", help=release_claims.__doc__)
    sub.set_defaults(job=release_claims)
    sub.add_argument("ledger", help="the folder that dispatch keeps")
    sub.add_argument(
        "--at", type=datetime.fromisoformat, help="the moment, in UTC; default: now"
    )
    sub.add_argument(
        "--reset", nargs="+", default=[], metavar="DAG#TASK#DAY", help="keys to reset"
    )
    daily_command(triage, "folder to hold the two queues")
    sub = daily_command(diagnose, "folder to hold the diagnoses")
    reader = sub.add_mutually_exclusive_group(required=True)
    reader.add_argument(
        "--completer",
        type=pkgutil.resolve_name,
        help="module:function that answers prompts",
    )
    reader.add_argument(
        "--classifier", help="folder in which learn_failure_classes left its model"
    )
    sub = command(audit, "folder to hold the records")
    sub.add_argument(
        "--whole", action="store_true", help="add diagnosis, schemas seen and paths"
    )
    sub = command(stream, "folder of the table and the job's progress", list(STREAMS))
    sub.add_argument(
        "--every",
        help='keep running, with a batch this often ("1 minute"); default: catch up once',
    )

    purposes = "\n".join(
        f"  {name}: {each.description}" for name, each in REPORTS.items()
    )
    plain = argparse.RawDescriptionHelpFormatter
    sub = command(report, None, list(REPORTS), epilog=purposes, formatter_class=plain)
    sub.add_argument(
        "--output", help="folder in which to store the report under its name"
    )
    sub.add_argument("--format", default="parquet", help="any format that Spark writes")
    sub.add_argument(
        "--dates", nargs="+", default=[], metavar="NAME=DATE", help="default: today"
    )
    return parser


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is report:
        try:
            args.dates = REPORTS[args.name].parse_dates(args.dates)
        except ValueError as error:
            parser.error(str(error))
    return args


def _log_missing_columns(error: MissingColumnsError) -> None:
    """Name each column and the model that needs it, in words that log diagnosis recognises."""
    for table, columns in error.missing.items():
        reader = next(
            (name for name, model in MODELS.items() if table in model.inputs), None
        )
        place = f" in model {reader}" if reader else ""
        for column in columns:
            logger.error(
                "UNRESOLVED_COLUMN%s: %s has none with name `%s`", place, table, column
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in ``spark`` or else a session of its own, and return the exit code."""
    args = _parse_args(argv)
    logging.basicConfig(format="[%(asctime)s] %(levelname)s - %(message)s")
    logging.getLogger("proofbox").setLevel(logging.INFO)
    spark = spark or get_session()
    try:
        args.job(spark, args)
    except BuildFailedError as error:
        logger.error("The build is blocked: %s", error)
        return 1
    except MissingColumnsError as error:
        _log_missing_columns(error)
        return 2
    except (AnalysisException, FileNotFoundError) as error:
        logger.error("%s", error)
        return 2
    except Exception:
        logger.exception("The job stopped")
        return 3
    return 0
