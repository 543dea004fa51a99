"""Ingestion produces the same results whether a table is held inline or distributed across rows."""

import re

import pytest

from gleanery.operators.cleaning.missing_rules import MissingValueRules
from gleanery.operators.ingestion import archives, payloads
from gleanery.sources.tables import read_table
from tests.odd_tables import API_KEY, payload
from tests.support import (
    assert_same_rows,
    make_timestamp,
    concat_file_parts,
    collect_rows,
    table,
    make_zip,
)

# Synthetic archive members, some deliberately malformed.
MEMBERS = [
    "\ufeffAge,Cholesterol,Max HR,HeartDisease,Note,Void\r\n1,0,5,1, a ,\r\n1.0,0,5,1, a ,\r\n2,7,,0\r\n3,10,8,0,NA,",
    'a,a,\n"x\ny",-0,1e3\n\n"x\ny",0,1000\n"q""",,2',
    'lone\n" "\nb',
    "only,names",
    "a\n1\n2,3",
    'a\n1\n"open',
    b"a\n" + b"1\n" * 10_000 + b"\xff",
    "\n\n",
]


def with_inline_files(runs):
    """Yield each run with its multipart files reassembled inline."""
    files = (
        {}
        if runs.parts is None
        else concat_file_parts(runs.parts, "delivery_id", "path")
    )
    for run in collect_rows(runs.rows):
        if run.pop("part_count"):
            full_content = files[run["delivery_id"], run["processed_path"]].decode()
            assert (
                full_content.startswith(run["content"])
                and run["raw_files"][-1]["content"] is None
            )
            run["content"], run["raw_files"][-1]["content"] = (
                full_content,
                files[run["delivery_id"], run["file_path"]],
            )
        yield run


def test_streamed_and_inline_members_produce_same_cells_and_runs(
    spark, odd_dir, monkeypatch, tiny_parts
):
    rows = [
        {
            "archive_id": -i,
            "fetched_at": make_timestamp(i),
            "dataset_ref": f"o/{i}",
            "body": make_zip({"t.csv": member}),
        }
        for i, member in enumerate(MEMBERS, start=1)
    ]
    raw_df = read_table(spark, odd_dir, "dataset_archives").unionByName(
        table(spark, "dataset_archives", rows)
    )
    raw_df = raw_df.dropDuplicates(["archive_id"])
    inline_cells = collect_rows(archives.preprocessed_cells(raw_df))
    inline_runs = list(with_inline_files(archives.archive_runs(raw_df)))

    monkeypatch.setattr("gleanery.sources.archives.MAX_MEMBER_BYTES", 0)
    monkeypatch.setattr("gleanery.functions.batched.CHARS_PER_BATCH", 1000)
    assert_same_rows(collect_rows(archives.preprocessed_cells(raw_df)), inline_cells)
    streamed_runs = list(with_inline_files(archives.archive_runs(raw_df)))
    assert_same_rows([run | {"is_long": False} for run in streamed_runs], inline_runs)
    assert {run["is_long"] for run in streamed_runs if run["status"] == "saved"} == {
        True
    }


def with_rounded_summaries(runs):
    """Round the mean and std in each run's summary, since their last digits depend on summation order."""

    def round_stats(summary):
        return summary and re.sub(
            r'"(mean|std)":([-\d.E]+)',
            lambda match: f"{match[1]} {float(match[2]):.9g}",
            summary,
        )

    return [
        run | {"summary": round_stats(run["summary"])}
        for run in with_inline_files(runs)
    ]


@pytest.mark.parametrize(
    "rules",
    [MissingValueRules(), MissingValueRules(fill_dates=False)],
    ids=["filled", "parsed"],
)
def test_distributed_and_inline_responses_produce_same_cells_and_runs(
    spark, odd_dir, monkeypatch, tiny_parts, rules
):
    # The API key echoed in the first response is a dummy value.
    bodies = [
        [
            {"a": 'x,"y"', API_KEY: API_KEY},
            {},
            {"b": 1, "a": ""},
            {"b": 4, API_KEY: API_KEY, "rare": 1},
            {},
        ],
        [{"lone": " "}, {"lone": "k"}, {}],
    ]
    extra_df = table(
        spark,
        "api_payloads",
        [payload(body, payload_id=-i) for i, body in enumerate(bodies, start=1)],
    )
    raw_df = (
        read_table(spark, odd_dir, "api_payloads")
        .unionByName(extra_df)
        .dropDuplicates(["payload_id"])
    )

    def collect_results():
        runs = payloads.payload_runs(
            payloads.extract_api_keys(raw_df), rules, summarize=True
        )
        return collect_rows(
            payloads.cleaned_cells(raw_df, rules)
        ), with_rounded_summaries(runs)

    inline_cells, inline_runs = collect_results()
    monkeypatch.setattr("gleanery.sources.responses.MAX_TABLE_CELLS", 0)
    distributed_cells, distributed_runs = collect_results()
    assert_same_rows(distributed_cells, inline_cells)
    assert_same_rows(
        distributed_runs,
        [run | {"is_long": run["status"] == "saved"} for run in inline_runs],
    )
    assert API_KEY not in str(distributed_runs)
