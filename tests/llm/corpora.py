"""Synthetic corpora and shared helpers for the LLM tests."""

import random
import re
import zlib

import duckdb
import pyarrow as pa

from gleanery.execution import create_local_dataframe
from gleanery.plans.sql import load_duckdb_statements
from tests.support import collect_rows, table

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "bb": "sch ein ung keit ü ö pf tz ach lich ge be zu ver ie".split(),
    "cc": "ка то ни ро ва ст ен ов ли пр мы жё".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded\ttext \n with\r\nbreaks  ",
    "no break　wide\x1fspaces\x85here",
    "ÀÉÎ İstanbul ẞ 한글 😀 é \x00 nul",
    "echo " * 60,
    "line one is here\nline one is here\n \n \nline one is here\r\n#*$%&|<>",
    "123 456.789 !!!",
]


def generate_text(seed, n_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def mutate_text(text: str, seed, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    words = text.split()
    for edit_index in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def make_doc_rows(texts, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def documents(spark, rows: list[dict]):
    return table(spark, "documents", rows)


def make_benchmark_df(spark, texts, item_ids=None):
    rows = [
        {"item_id": item_id, "text": text}
        for item_id, text in zip(item_ids or range(len(texts)), texts)
    ]
    return create_local_dataframe(spark, rows, "item_id long, text string")


def write_tables(tmp_path, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def collect_by_doc_id(df) -> dict:
    return {row["doc_id"]: row for row in collect_rows(df)}


def run_sql_statement(name: str, **tables: pa.Table) -> list[dict]:
    """Run one of the package's named SQL statements in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        for view_name, arrow_table in tables.items():
            connection.register(view_name, arrow_table)
        return (
            connection.sql(load_duckdb_statements("gleanery.llm.sql")[name])
            .to_arrow_table()
            .to_pylist()
        )
