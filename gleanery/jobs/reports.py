"""Report on the stored catalog and on each of its CSV documents, also on those that are stored in parts."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from gleanery.execution import (
    create_local_dataframe,
    observe_metrics,
    repartition_if_small,
    staging_scope,
)
from gleanery.jobs.indexing import read_document_parts
from gleanery.operators.catalog.listing import corpus_dashboard
from gleanery.operators.exploration.documents import (
    csv_box_stats,
    explore_csv_documents,
)
from gleanery.operators.exploration.domains import domain_reports
from gleanery.operators.modeling.task import judge_documents
from gleanery.operators.profiling import audits, documents
from gleanery.operators.profiling.documents import CsvDocuments
from gleanery.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[[CsvDocuments], DataFrame]] = {
    "profiles": documents.profile_csv_documents,
    "columns": documents.classify_csv_columns,
    "targets": documents.explain_target_candidates,
    "domains": documents.detect_domain,
    "tasks": judge_documents,
    "flaws": audits.audit_csv_documents,
    "cleaning": audits.audit_csv_cleaning,
    "worst_columns": audits.worst_csv_columns,
    "boxes": csv_box_stats,
    "exploration": explore_csv_documents,
    "subjects": domain_reports,
}


def catalog_dashboard(warehouse: Warehouse) -> DataFrame:
    """Build the ``corpus_dashboard`` for the stored catalog, using the full length of every document."""
    catalog = warehouse.read("library_docs")
    return corpus_dashboard(
        catalog, warehouse.read("categories"), read_document_parts(warehouse, catalog)
    )


def read_csv_documents(warehouse: Warehouse) -> CsvDocuments:
    """Read the catalog's CSV documents and their parts as input for any of the ``REPORTS``."""
    catalog = warehouse.read("library_docs")
    return CsvDocuments(
        repartition_if_small(catalog), read_document_parts(warehouse, catalog)
    )


def report_on_documents(
    warehouse: Warehouse, output: str, report_names: Iterable[str] = REPORTS
) -> DataFrame:
    """Write each of the selected ``REPORTS`` as Parquet to ``<output>/<name>``. Return ``report, row_count``.

    Parsing and type inference for large documents run once and are shared by all reports.
    """
    report_stats = []
    with staging_scope(warehouse.spark):
        csv_documents = read_csv_documents(warehouse)
        for name in dict.fromkeys(report_names):
            report, get_metrics = observe_metrics(
                REPORTS[name](csv_documents), row_count="count(*)"
            )
            report.write.parquet(f"{output}/{name}")
            report_stats.append({"report": name, **get_metrics()})
    return create_local_dataframe(
        warehouse.spark, report_stats, "report string, row_count bigint"
    )
