"""Test that API keys are never persisted in any encoding and that nothing else is masked. All keys are fake."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from gleanery.execution import create_local_dataframe, get_checkpoint_dir
from gleanery.functions.secrets import api_key_pattern, mask_bytes, mask_text
from gleanery.jobs.collection import CollectionSettings, collect
from tests.odd_tables import payload
from tests.support import collect_rows, table

SENT = "zq%2Bvx%2Fkwjh%3D%3D"
PLAIN = "zq+vx/kwjh=="
SECRET_VARIANTS = [
    SENT,
    PLAIN,
    SENT.lower(),
    "zq%252bvx%2Fkwjh=%3d",
    r"zq+vx\/kwjh==",
    "zq&#43;vx&#x2F;kwjh==",
]


def test_masks_all_escape_variants_and_short_keys_only_as_whole_words(spark):
    cases = [(SENT, f"a{variant}b", "a***b") for variant in SECRET_VARIANTS] + [
        ("test", "latest contest tests", "latest contest tests"),
        ("test", r"test, key%3Dtest\ntest_1", r"***, key%3D***\n***_1"),
        ("%ED%82%A4.(a)", "키.(a) 키x(a)", "*** 키x(a)"),
        ("", "no key", "no key"),
    ]
    rows = [
        {"url": f"https://a.example/?key={key}", "text": text, "expected": masked}
        for key, text, masked in cases
    ]
    df = create_local_dataframe(spark, rows, "url string, text string, expected string")
    df = df.withColumn("pattern", api_key_pattern("url", parameter="key"))
    pattern = col("pattern")
    invalid_utf8 = concat(lit(b"\xb0 "), col("text").cast("binary"))
    masked_df = df.select(
        "expected", mask_text(col("text"), pattern), mask_bytes(invalid_utf8, pattern)
    )
    for row in masked_df.collect():
        assert row[1:] == (row.expected, b"\xb0 " + row.expected.encode())


@pytest.mark.parametrize("max_cells", [1_000, 0], ids=["inline", "in parts"])
def test_api_key_does_not_leak_into_warehouse_or_staging_files(
    spark, warehouse, tmp_path, monkeypatch, max_cells
):
    monkeypatch.setattr("gleanery.sources.responses.MAX_TABLE_CELLS", max_cells)
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.rglob("*"))
    records = [
        {"latest": "contest", PLAIN: variant, "remark": f"key {variant}"}
        for variant in SECRET_VARIANTS
    ] + [{"latest": "test"}]
    url = f"https://a.example/?serviceKey={SENT}&serviceKey=test"
    payloads_df = table(
        spark, "api_payloads", [payload(records, payload_id=1, request_url=url)]
    )
    (document,) = collect_rows(
        collect(
            warehouse,
            payloads=payloads_df,
            settings=CollectionSettings(index_summaries=True),
        )
    )

    assert (
        document["content"]
        == "latest,***,remark\n"
        + "contest,***,key ***\n" * len(SECRET_VARIANTS)
        + "***,***,key ***\n"
    )
    for file in filter(
        Path.is_file,
        {*checkpoint_dir.rglob("*"), *tmp_path.rglob("*")} - existing_paths,
    ):
        content = (
            pq.ParquetFile(file).read().to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert "kwjh" not in str(content), file
