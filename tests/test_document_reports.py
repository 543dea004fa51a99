"""Check catalog document reports against hand-computed results."""

import pytest

from gleanery.operators.catalog.filtering import filter_document_list
from gleanery.operators.exploration.documents import csv_box_stats
from gleanery.operators.exploration.domains import domain_reports
from gleanery.operators.profiling.audits import audit_csv_cleaning, worst_csv_columns
from gleanery.operators.profiling.documents import explain_target_candidates
from tests.support import make_timestamp, table


def make_csv_documents_df(spark, *tables):
    texts = (
        "\n".join(",".join(map(str, row)) for row in [header.split(","), *rows])
        for header, rows in tables
    )
    common_fields = {"title": "t.csv", "display_name": "churn"}
    rows = [
        common_fields | {"document_id": doc_id, "content": text}
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, "library_docs", rows)


def test_target_candidates_include_scores_and_reasons(spark):
    rows = [(i % 2, i % 3 or "", i % 17) for i in range(20)]
    documents = make_csv_documents_df(spark, ("Is Returned,Target_Y,size", rows))
    result_df = (
        explain_target_candidates(documents)
        .orderBy("rank")
        .select("score", "null_count", "keywords", "reasons")
    )
    assert list(map(tuple, result_df.collect())) == [
        (13, 0, ["return", "returned"], ["keyword", "binary"]),
        (13, 7, ["target", "y"], ["keyword", "binary"]),
    ]


def test_reports_fifth_column_outlier_before_and_after_cleaning(spark):
    rows = [(1, 1, 1, d, e) for d, e in [(1, 1), (1, 1), (1, 2), ("", 2), (1, 90)]]
    documents = make_csv_documents_df(spark, ("a,b,c,d,e", rows))
    assert {
        row.item: (row.before, row.after)
        for row in audit_csv_cleaning(documents).collect()
    } == {
        "row_count": (5, 4),
        "null_cells": (1, 0),
        "sentinel_zeros": (0, 0),
        "duplicate_rows": (1, 1),
        "iqr_outliers": (1, 0),
    }
    assert list(map(tuple, worst_csv_columns(documents).collect())) == [
        (0, 1, "d", 1, 0.2)
    ]
    assert tuple(csv_box_stats(documents).filter("column_name = 'e'").first())[2:] == (
        1,
        2,
        2,
        1,
        2,
        1,
        5,
    )


def test_domain_reports_decode_one_hot_columns_and_handle_failed_fit(spark):
    header = "Churn,AGE,Calls,payment_method_Credit Card,payment_method_PayPal"
    counts = {
        (1, 40, 3, 1, 0): 9,
        (0, 40, 3, 1, 1): 3,
        (1, 20, 3, 0, "?"): 3,
        (0, 20, 3, 0, 1): 9,
        (2, 99, 9, 0, 0): 1,
    }
    separable_rows = [(int(i > 10), i, 3, 0, 0) for i in range(24)]
    non_separable_rows = [row for row, count in counts.items() for _ in range(count)]
    documents = make_csv_documents_df(
        spark, (header, non_separable_rows), (header, separable_rows)
    )
    metrics = {
        (row.document_id, *row[2:6]): row.value
        for row in domain_reports(documents).collect()
    }

    rates = {
        key[3]: value
        for key, value in metrics.items()
        if key[:3] == (0, "rate", "payment_method")
    }
    assert rates == {"Credit Card": 0.75, "Bank Transfer": 1, "PayPal": 0}
    # The odds are 3 at one standard deviation above the mean age and 1/3 at one below.
    assert metrics[0, "odds", "age", "", "odds_ratio"] == pytest.approx(3)
    assert (
        metrics[0, "odds", "calls", "", "odds_ratio"]
        == metrics[0, "odds", "calls", "", "p_value"]
        == 1
    )
    assert {key[1] for key in metrics if key[0] == 1} == {
        "class",
        "box",
        "rate",
        "correlation",
    }


def test_filters_document_list_across_fields_and_by_category(spark):
    rows = [(1, 7, "Café"), (2, None, "cafe"), (3, 7, "tea")]
    documents = [
        {
            "document_id": doc_id,
            "title": "t.txt",
            "category_id": category_id,
            "content": text,
            "created_at": make_timestamp(doc_id),
        }
        for doc_id, category_id, text in rows
    ]
    filters = [(" DRINKS café\u3000", None), ("", 7), ("없음", 0), (None, 8)]
    requests = [
        {"request_id": i, "request_text": text, "category_id": category_id}
        for i, (text, category_id) in enumerate(filters)
    ]
    categories = table(
        spark, "categories", [{"category_id": 7, "category_name": "Drinks"}]
    )
    requests = table(spark, "user_requests", requests)
    documents = table(spark, "library_docs", documents)
    result_df = filter_document_list(requests, documents, categories)
    assert sorted(row[:3] for row in result_df.collect()) == [
        (0, 1, 1),
        (1, 1, 2),
        (1, 3, 1),
        (2, 2, 1),
    ]
