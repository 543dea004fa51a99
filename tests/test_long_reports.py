"""Every report returns the same rows for multipart and inline documents."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from gleanery.errors import UnusableTableError
from gleanery.jobs.reports import REPORTS
from gleanery.operators.profiling.documents import CsvDocuments, profile_csv_documents
from tests.support import assert_same_rows, collect_rows, stored_rows, table

LINES_PER_PART = 9


def make_borderline_csv_texts() -> list[str]:
    """Generate synthetic CSVs with columns near the thresholds for numeric and date type inference."""
    rng = random.Random(3)
    value_pools = [
        ["1", "1.0", " 1", "-0", "0", '"1,200[a]"', "7%", "90", "n/a", "?"],
        [
            "2024-01-31",
            " 2024-01-31",
            "2024-02-30",
            "2023-05-06",
            "2023-05-07",
            "2024/01/31",
        ],
        ["2024-01-31 00:00:00", "2024-01-31 06:00:00", "2024-03-01 00:00:00", ""],
        ["missing", "", "a", "b", "한"],
        ["", "", "", "2.5"],
        ["0", "1"],
    ]
    column_names = [
        "year",
        "weekday",
        "price",
        "id",
        "note",
        "Churn",
        "age",
        "calls",
        "region_x",
        "region_y",
    ]

    def generate_csv(row_count: int) -> str:
        columns = rng.choices(value_pools, k=rng.randint(2, 6))
        rows = (",".join(map(rng.choice, columns)) for _ in range(row_count))
        return "\n".join([",".join(rng.sample(column_names, len(columns))), *rows])

    return [generate_csv(row_count) for row_count in range(45)]


@pytest.fixture(scope="module")
def results(spark, data_dir, odd_dir):
    """Run each report on multipart and inline documents, concurrently because small jobs spend most time waiting."""
    stored_docs = [
        row
        for input_dir in (odd_dir, data_dir)
        for row in stored_rows(input_dir, "library_docs")
    ]
    synthetic_docs = [
        {"title": "t.csv", "display_name": "churn", "content": text}
        for text in make_borderline_csv_texts()
    ]
    documents = [
        row | {"document_id": doc_id}
        for doc_id, row in enumerate(stored_docs + synthetic_docs)
    ]
    parts = [
        {
            "document_id": row["document_id"],
            "part_no": part_no,
            "content": b"".join(lines[start:][:LINES_PER_PART]).decode(),
        }
        for row in documents
        for lines in [row["content"].encode().splitlines(keepends=True)]
        for part_no, start in enumerate(range(0, len(lines), LINES_PER_PART))
    ]
    # Keep one document inline so that each report combines the inline and multipart code paths.
    catalog_rows = [
        row | {"content": "", "part_count": 1} for row in documents[:-1]
    ] + documents[-1:]
    inline_df = table(spark, "library_docs", documents)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr("gleanery.operators.profiling.long_tables.ROWS_PER_BLOCK", 16)
        multipart_docs = CsvDocuments(
            table(spark, "library_docs", catalog_rows),
            table(spark, "document_parts", parts),
        )
        assert (
            multipart_docs.long.rows.count()
            > multipart_docs.long.outlines.count()
            > multipart_docs.inline.count()
            == 1
        )

        def run_report(name, docs):
            return collect_rows(REPORTS[name](docs))

        return {
            name: [
                pool.submit(run_report, name, docs)
                for docs in (multipart_docs, inline_df)
            ]
            for name in reversed(REPORTS)
        }


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_for_multipart_and_inline_documents(results, name):
    multipart_rows, inline_rows = (future.result() for future in results[name])
    assert len({row["document_id"] for row in inline_rows}) > 10
    assert_same_rows(multipart_rows, inline_rows)


def test_profiling_raises_when_document_parts_are_missing(spark):
    documents = table(
        spark,
        "library_docs",
        [{"document_id": 1, "title": "t.csv", "content": "a\n1", "part_count": 2}],
    )
    with pytest.raises(UnusableTableError, match="stored in parts"):
        profile_csv_documents(documents)
