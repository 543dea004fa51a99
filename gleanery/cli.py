"""Run the jobs and queries from a shell or a scheduler."""

import datetime
import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.errors import GleaneryError
from gleanery.functions.columns import ROW_POSITION, ROW_ID
from gleanery.functions.urls import API_KEY_PARAMETER
from gleanery.jobs import (
    catalog,
    collection,
    indexing,
    ingestion,
    modeling,
    questions,
    tables,
    zones,
)
from gleanery.jobs.reports import REPORTS, catalog_dashboard, report_on_documents
from gleanery.jobs.search import filter_catalog, search_catalog, sync_postings
from gleanery.operators.catalog.categories import requested_categories
from gleanery.operators.catalog.merging import run_summary
from gleanery.operators.cleaning.missing_rules import MissingValueRules
from gleanery.operators.common.ordering import with_line_numbers
from gleanery.operators.modeling.features import Features
from gleanery.operators.modeling.settings import FOREST_DEPTH
from gleanery.plans.directory import named_queries
from gleanery.session import build_session
from gleanery.sources.csv_files import read_csv_table
from gleanery.sources.filesystem import Folder
from gleanery.sources.folders import read_archive_folder, read_upload_folder
from gleanery.sources.tables import read_parquet
from gleanery.sources.warehouse import Warehouse
from gleanery.streaming import jobs as streams
from gleanery.streaming.landing import Landing

PREVIEW_ROWS, PREVIEW_WIDTH = 100, 60

# Maps each input kind to its source table, ingestion job and optional raw file reader.
INGESTION_JOBS = {
    "payloads": ("api_payloads", ingestion.ingest_api_payloads, None),
    "archives": (
        "dataset_archives",
        ingestion.ingest_dataset_archives,
        read_archive_folder,
    ),
    "pages": ("web_fetches", ingestion.ingest_web_pages, None),
    "uploads": ("uploads", ingestion.ingest_uploads, read_upload_folder),
}
STREAMING_JOBS = {
    "feeds": streams.refresh_feeds,
    "uploads": streams.index_uploads,
    "trend": streams.track_station_trend,
}

ARGUMENTS = {
    "warehouse": {"help": "folder of the stored catalog, index and logs"},
    "input": {"help": "Parquet file or folder"},
    "output": {"help": "a folder that does not exist yet"},
    "kind": {"choices": INGESTION_JOBS},
    "stream": {"choices": STREAMING_JOBS},
    "query": {
        "choices": named_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with one <table>.parquet per table"},
    "table": {"help": "name of a table in the warehouse"},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--documents": {"help": "Parquet folder of existing documents"},
    "--categories": {"help": "Parquet folder of existing categories"},
    "--manifests": {"help": "Parquet folder of existing run manifests"},
    "--archives": {"help": "Parquet folder of landed dataset archives"},
    "--payloads": {"help": "Parquet folder of landed API responses"},
    "--days": {
        "nargs": "+",
        "type": datetime.date.fromisoformat,
        "help": "days to run, as 2025-01-31 (default: all)",
    },
    "--index-summaries": {
        "action": "store_true",
        "help": "also index a summary of each API table",
    },
    "--files": {
        "action": "store_true",
        "help": "the input is a plain folder of uploads or ZIP files",
    },
    "--key-parameter": {
        "default": API_KEY_PARAMETER,
        "help": "the URL parameter that holds the API key",
    },
    "--export": {
        "help": "also write the new raw and processed files and manifests into this folder tree"
    },
    "--csv": {"action": "store_true", "help": "the input is CSV with a header"},
    "--document": {
        "type": int,
        "help": "the input is a warehouse, and the table is its CSV document with this id",
    },
    "--key": {
        "default": ROW_ID,
        "help": "unique integer column that orders the rows; added if absent",
    },
    "--target": {"help": "the column to predict"},
    "--forest-depth": {
        "type": int,
        "default": FOREST_DEPTH,
        "help": "depth of the forest's trees, at most 30",
    },
    "--require": {"nargs": "+", "default": [], "help": "columns that must be present"},
    "--drop-threshold": {
        "type": float,
        "default": MissingValueRules.drop_threshold,
        "help": "null share to drop at",
    },
    "--approximate": {
        "action": "store_true",
        "help": "build and use the approximate index",
    },
    "--wildcards": {
        "action": "store_true",
        "help": "let %% stand for any characters and _ for one",
    },
    "--only": {
        "nargs": "+",
        "choices": REPORTS,
        "default": REPORTS,
        "metavar": "REPORT",
        "help": "of: %(choices)s",
    },
    "--interval": {
        "help": "keep running, with a batch every interval such as '1 minute'"
    },
}


def _load_analysis_table(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.document is not None:
        return catalog.read_document_table(
            Warehouse(spark, args.input), args.document, args.key
        )
    df = (
        read_csv_table(spark, args.input, placed=True)
        if args.csv
        else spark.read.parquet(args.input)
    )
    return (
        df.drop(ROW_POSITION)
        if args.key in df.columns
        else with_line_numbers(df, args.key)
    )


def _read_requests(spark: SparkSession, args: Namespace, kind: str) -> DataFrame:
    return read_parquet(spark, "user_requests", args.input).filter(
        f"request_kind = '{kind}'"
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query on a directory of tables."""
    result_df = named_queries()[args.query](spark, args.data_dir)
    return result_df.write.parquet(args.output) if args.output else result_df


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from existing tables without copying them."""
    table_paths = {
        "library_docs": args.documents,
        "categories": args.categories,
        "run_manifests": args.manifests,
    }
    Warehouse(spark, args.warehouse).adopt(
        **{name: path for name, path in table_paths.items() if path}
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest landed API responses, archives, pages or uploads."""
    table, job, read_files = INGESTION_JOBS[args.kind]
    if args.files and not read_files:
        raise GleaneryError(
            "Only uploads and archives can be read from a plain folder."
        )
    source_df = (
        read_files(spark, args.input)
        if args.files
        else read_parquet(spark, table, args.input)
    )
    warehouse = Warehouse(spark, args.warehouse)
    result_df = job(
        warehouse,
        source_df,
        **({"key_parameter": args.key_parameter} if args.kind == "payloads" else {}),
    )
    if args.export:
        zones.export_files(warehouse, args.export, incremental=True)
    return result_df.groupBy("status").count().orderBy("status")


def collect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the scheduled collection: ingest, merge into the catalog and index."""
    warehouse = Warehouse(spark, args.warehouse)
    paths = {"dataset_archives": args.archives, "api_payloads": args.payloads}
    source_dfs = (
        read_parquet(spark, table, path) if path else None
        for table, path in paths.items()
    )
    rules = MissingValueRules(drop_threshold=args.drop_threshold)
    settings = collection.CollectionSettings(
        index_summaries=args.index_summaries,
        rules=rules,
        key_parameter=args.key_parameter,
    )
    collection.collect(warehouse, *source_dfs, days=args.days, settings=settings)
    if args.export:
        zones.export_files(warehouse, args.export, incremental=True)
    summary_df = run_summary(warehouse.read("collection_log")).orderBy(
        "run_day", "source_type", ascending=False
    )
    return (
        summary_df.filter(summary_df.run_day.isin(args.days))
        if args.days
        else summary_df
    )


def edit(spark: SparkSession, args: Namespace) -> None:
    """Apply a log of catalog edits."""
    warehouse = Warehouse(spark, args.warehouse)
    edits_df = read_parquet(spark, "catalog_edits", args.input)
    catalog.ensure_categories(warehouse, requested_categories(edits_df))
    catalog.merge_seed_documents(warehouse, edits_df)
    catalog.refresh_documents(warehouse, edits_df)
    catalog.rename_documents(warehouse, edits_df)
    catalog.delete_categories(warehouse, edits_df)


def index(spark: SparkSession, args: Namespace) -> None:
    """Build or update the chunk index."""
    (indexing.sync_approximate_index if args.approximate else indexing.sync_index)(
        Warehouse(spark, args.warehouse)
    )


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a grounded prompt and its sources for every question."""
    prompts_df = questions.answer_questions(
        Warehouse(spark, args.warehouse), _read_requests(spark, args, "ask")
    )
    return (
        prompts_df.groupBy("scope", "hit_count").count().orderBy("scope", "hit_count")
    )


def highlight(spark: SparkSession, args: Namespace) -> None:
    """Write the documents cited for previous questions, page by page, with the evidence highlighted."""
    warehouse = Warehouse(spark, args.warehouse)
    questions.highlight_sources(warehouse, warehouse.read("sources")).write.parquet(
        args.output
    )


def nearest(spark: SparkSession, args: Namespace) -> None:
    """Write each question's nearest-neighbor chunks from the full index."""
    requests_df = _read_requests(spark, args, "ask")
    questions.find_nearest(
        Warehouse(spark, args.warehouse), requests_df, args.approximate
    ).write.parquet(args.output)


def search(spark: SparkSession, args: Namespace) -> None:
    """Update the stored postings, then write the results of every keyword search."""
    requests_df = _read_requests(spark, args, "search")
    search_catalog(
        Warehouse(spark, args.warehouse), requests_df, args.wildcards
    ).write.parquet(args.output)


def filter_list(spark: SparkSession, args: Namespace) -> None:
    """Write the catalog listing filtered by each search's category and keyword."""
    filter_catalog(
        Warehouse(spark, args.warehouse), _read_requests(spark, args, "search")
    ).write.parquet(args.output)


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show the catalog's totals, documents per day and length distribution, or write them to Parquet."""
    stats_df = catalog_dashboard(Warehouse(spark, args.warehouse))
    return (
        stats_df.write.parquet(args.output)
        if args.output
        else stats_df.orderBy(stats_df.section.desc(), "label")
    )


def rebuild_postings(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the search postings, dropping stale entries."""
    sync_postings(Warehouse(spark, args.warehouse), rebuild=True)


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Handle missing values in a table."""
    rules = MissingValueRules(drop_threshold=args.drop_threshold)
    tables.clean_missing_values(
        _load_analysis_table(spark, args),
        args.output,
        args.target,
        args.require,
        rules,
        args.key,
    )
    return spark.read.parquet(f"{args.output}/actions").orderBy("step")


def preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate a table, remove invalid zeros and impute missing values."""
    tables.preprocess_table(_load_analysis_table(spark, args), args.output, args.key)
    return spark.read.parquet(f"{args.output}/summary")


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count a table's data quality issues before and after cleaning."""
    return tables.audit_table(_load_analysis_table(spark, args), args.output, args.key)


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute exploratory data analysis (EDA) statistics for a table."""
    tables.explore_table(_load_analysis_table(spark, args), args.output, args.key)
    return spark.read.parquet(f"{args.output}/column_roles").orderBy("position")


def model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare three models on a table and log the best."""
    features = Features.by_role(
        _load_analysis_table(spark, args), args.target, args.key
    )
    leaderboard_df = modeling.model_table(
        Warehouse(spark, args.warehouse), features, args.input, args.forest_depth
    )
    preview_columns = (
        "rank",
        "model",
        "target_column",
        "task",
        "train_score",
        "valid_score",
        "band",
        "error",
    )
    return leaderboard_df.orderBy("rank").select(*preview_columns)


def model_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare three models on every CSV document and log the best for each."""
    results_df = modeling.model_csv_documents(Warehouse(spark, args.warehouse))
    return (
        results_df.groupBy("task", "best_model").count().orderBy("task", "best_model")
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile, audit and explore every CSV document in the catalog, regardless of size."""
    return report_on_documents(Warehouse(spark, args.warehouse), args.output, args.only)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates the warehouse as files land."""
    landing = Landing(args.input, interval=args.interval)
    STREAMING_JOBS[args.stream](
        Warehouse(spark, args.warehouse), landing
    ).awaitTermination()


def show(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show a warehouse table, or copy it to plain Parquet."""
    df = Warehouse(spark, args.warehouse).read(args.table)
    return df.write.parquet(args.output) if args.output else df


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the collected files and manifests to a directory tree."""
    print(
        f"{zones.export_files(Warehouse(spark, args.warehouse), args.output)} files written"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a warehouse table into one directory per partition."""
    Warehouse(spark, args.warehouse).compact(args.table)


COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], str] = {
    query: "query data_dir --output",
    adopt: "warehouse --documents --categories --manifests",
    ingest: "kind input warehouse --files --key-parameter --export",
    collect: "warehouse --archives --payloads --days --index-summaries --drop-threshold --key-parameter --export",
    stream: "stream input warehouse --interval",
    edit: "input warehouse",
    index: "warehouse --approximate",
    ask: "input warehouse",
    highlight: "warehouse output",
    nearest: "input warehouse output --approximate",
    search: "input warehouse output --wildcards",
    filter_list: "input warehouse output",
    dashboard: "warehouse --output",
    rebuild_postings: "warehouse",
    clean: "input output --csv --document --key --target --require --drop-threshold",
    preprocess: "input output --csv --document --key",
    audit: "input output --csv --document --key",
    explore: "input output --csv --document --key",
    model: "input warehouse --csv --document --key --target --forest-depth",
    model_documents: "warehouse",
    report: "warehouse output --only",
    show: "warehouse table --output",
    export: "warehouse output",
    compact: "warehouse table",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gleanery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for name in arguments.split():
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print a preview of its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if getattr(args, "output", None):
            Folder(spark, args.output).require_unused()
        preview_df = args.run(spark, args)
    except GleaneryError as error:
        print(f"gleanery: {error}", file=sys.stderr)
        return 1
    if preview_df is not None:
        preview_df.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)
    return 0
