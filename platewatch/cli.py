"""Command-line interface for running a query, or a job against a persistent warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch import rules
from platewatch.jobs import (
    clean,
    exports,
    extract,
    ingest,
    load,
    modelling,
    reports,
    training,
    views,
)
from platewatch.jobs.load import INSPECTIONS_TABLE
from platewatch.jobs.modelling import EVENTS_TABLE, PROFILES_TABLE, TRAINING_TABLE
from platewatch.operators import cleaning
from platewatch.operators.place_history import risk_training_set
from platewatch.operators.violations import filter_inspections
from platewatch.plans.catalog import discover_queries
from platewatch.session import build_session
from platewatch.sources.chunk_folders import read_chunk_folders
from platewatch.sources.inputs import read_bucket_folder, read_raw_records, read_table
from platewatch.sources.ndjson import scan_lines
from platewatch.sources.warehouse import Warehouse

RULE_SETS = {
    "standard": cleaning.STANDARD,
    "strict": cleaning.STRICT,
    "literal": cleaning.LITERAL,
}
MAX_DISPLAY_ROWS = 50

Options = argparse.Namespace
Job = Callable[[Warehouse, Options], DataFrame | str | None]


def _read_input(warehouse: Warehouse, options: Options, table_name: str) -> DataFrame:
    return read_table(warehouse.spark, options.data, table_name)


def _extract(warehouse: Warehouse, options: Options) -> None:
    """Land the pages of unfinished runs."""
    extract.extract_pages(
        _read_input(warehouse, options, "api_pages"),
        warehouse,
        options.dates,
        options.max_offset,
    )


def _clean(warehouse: Warehouse, options: Options) -> None:
    """Clean and publish the committed raw records."""
    if options.chunks:
        raw_df, manifests_df = read_chunk_folders(
            options.chunks, warehouse, options.dates
        )
    else:
        raw_df = read_raw_records(warehouse.spark, options.data)
        manifests_df = _read_input(warehouse, options, "batch_manifests")
    clean.clean_batches(
        raw_df, manifests_df, warehouse, options.dates, RULE_SETS[options.rules]
    )


def _load(warehouse: Warehouse, options: Options) -> None:
    """Load published batches into the inspections table."""
    load.load_batches(warehouse, options.dates, full_reload=options.full_reload)


def _ingest(warehouse: Warehouse, options: Options) -> None:
    """Extract, clean and load, skipping what is done."""
    attempts_df = _read_input(warehouse, options, "api_pages")
    gap_dates = ingest.ingest(
        attempts_df, warehouse, options.dates, options.max_offset, options.accept_gaps
    )
    if gap_dates and not options.accept_gaps:
        raise FileNotFoundError(
            f"landed pages of {', '.join(gap_dates)} are lost; supply them again or use --accept-gaps"
        )


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Rewrite a table into one folder, or one per partition."""
    warehouse.table(options.table).compact()


def _load_ndjson(warehouse: Warehouse, options: Options) -> None:
    """Load a folder of NDJSON files into a table."""
    load.load_ndjson(scan_lines(warehouse.spark, [options.folder]), warehouse)


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """Bring events, profiles and the training table up to date."""
    checkpoints = read_bucket_folder(warehouse.spark, options.data, "checkpoints")
    modelling.refresh_tables(
        _read_input(warehouse, options, "lookup_responses"), checkpoints, warehouse
    )


def _train(warehouse: Warehouse, options: Options) -> None:
    """Train and save a model."""
    if options.model == "decision":
        training.train_decision_model(warehouse.table(TRAINING_TABLE).read(), warehouse)
    else:
        training_df = risk_training_set(
            warehouse.table(EVENTS_TABLE).read(), warehouse.table(PROFILES_TABLE).read()
        )
        training.train_risk_model(training_df, warehouse)


def _run_decision_report(warehouse: Warehouse, options: Options) -> str:
    """Recommend outcomes with the saved decision model."""
    tables = (
        warehouse.table(TRAINING_TABLE).read(),
        warehouse.table(PROFILES_TABLE).read(),
    )
    report_args = options.inspector, options.size, options.seed
    return reports.build_decision_report(
        *tables, warehouse, *report_args, in_parts=options.in_parts
    ).path


def _run_risk_report(warehouse: Warehouse, options: Options) -> str:
    """Rank sampled places with the saved risk model."""
    tables = (
        warehouse.table(EVENTS_TABLE).read(),
        warehouse.table(PROFILES_TABLE).read(),
    )
    sizes = options.n, options.top_n
    return reports.build_risk_report(
        *tables, warehouse, options.inspector, options.month, *sizes, options.seed
    ).path


def _run_lookup_list(warehouse: Warehouse, options: Options) -> DataFrame | str:
    """Export the list of restaurants to look up, or show one batch of the last export."""
    if options.batch is not None:
        return exports.read_lookup_batch(warehouse, options.batch)
    exports.export_master_list(warehouse.table(INSPECTIONS_TABLE).read(), warehouse)
    return warehouse.output(exports.MASTER_LIST_EXPORT).folder()


def _export_slice(warehouse: Warehouse, options: Options) -> str:
    """Export the inspections that match some filters as CSV."""
    filters = options.first_date, options.last_date, options.category, options.code
    exports.export_slice(
        filter_inspections(warehouse.table(INSPECTIONS_TABLE).read(), *filters),
        warehouse,
    )
    return warehouse.output(exports.SLICE_EXPORT).folder()


def _run_sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run SQL over the warehouse's tables and the violation views."""
    if options.code_sheet:
        views.load_code_sheet(options.code_sheet, warehouse)
    warehouse.register_tables()
    views.create_views(
        warehouse.table(INSPECTIONS_TABLE).read(),
        warehouse.table(views.CODE_SHEET_TABLE).read(),
    )
    return warehouse.spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platewatch", description="Food-inspection analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="write a resulting table to this new Parquet folder instead of showing it",
        )
        return subparser

    def add_job(
        name: str, handler: Job, dated: bool = False
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, inspect.getdoc(handler))
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="folder of the warehouse; it starts from the input",
        )
        if dated:
            subparser.add_argument(
                "--dates",
                nargs="+",
                metavar="yyyy-MM-dd",
                help="run dates (default: all)",
            )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("query", "Run one query.").add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    extract_parser = add_job("extract", _extract, dated=True)
    ingest_parser = add_job("ingest", _ingest, dated=True)
    for job_parser in (extract_parser, ingest_parser):
        job_parser.add_argument(
            "--max-offset", type=int, default=0, help="records per run (0: all)"
        )
    ingest_parser.add_argument(
        "--accept-gaps",
        action="store_true",
        help="load dates even if landed pages are lost",
    )
    add_job("compact", _compact).add_argument("table")
    add_job("load", _load, dated=True).add_argument(
        "--full-reload", action="store_true", help="empty the table first"
    )
    add_job("load-ndjson", _load_ndjson).add_argument("folder")
    add_job("refresh", _refresh)
    add_job("train", _train).add_argument("model", choices=("decision", "risk"))
    add_job("lookup-list", _run_lookup_list).add_argument(
        "--batch", type=int, help="number of a batch, from 0"
    )

    clean_parser = add_job("clean", _clean, dated=True)
    clean_parser.add_argument("--rules", choices=RULE_SETS, default="standard")
    clean_parser.add_argument(
        "--chunks",
        help="read date folders of NDJSON chunks and manifests instead of the input",
    )

    decision_parser = add_job("decision-report", _run_decision_report)
    risk_parser = add_job("risk-report", _run_risk_report)
    for report_parser in (decision_parser, risk_parser):
        report_parser.add_argument("--inspector", required=True)
        report_parser.add_argument("--seed", type=int, default=rules.SEED)
    decision_parser.add_argument(
        "--size", type=int, help="inspections to sample (default: score all)"
    )
    decision_parser.add_argument(
        "--in-parts", action="store_true", help="write a folder of files in parallel"
    )
    risk_parser.add_argument(
        "--month", required=True, help="tag of the scoring run, such as 2025_01"
    )
    risk_parser.add_argument("--n", type=int, default=30, help="places to sample")
    risk_parser.add_argument("--top-n", type=int, default=50, help="places to keep")

    slice_parser = add_job("slice", _export_slice)
    slice_parser.add_argument("--first-date", type=date.fromisoformat)
    slice_parser.add_argument("--last-date", type=date.fromisoformat)
    slice_parser.add_argument("--category")
    slice_parser.add_argument("--code", type=int)

    sql_parser = add_job("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--code-sheet",
        help="CSV of codes and descriptions that replaces the code table first",
    )
    return parser


def _run(spark: SparkSession, options: Options) -> DataFrame | str | None:
    if options.command == "query":
        return discover_queries()[options.name](spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    return options.run(
        warehouse.start_from(
            options.data,
            INSPECTIONS_TABLE,
            EVENTS_TABLE,
            PROFILES_TABLE,
            views.CODE_SHEET_TABLE,
        ),
        options,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the command and show or write its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(query)}"
                for name, query in discover_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platewatch").setLevel(logging.INFO)
    try:
        result = _run(build_session(), options)
    except (ValueError, IndexError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result:
        print(result)
