"""End-to-end CLI tests, from input files to stored results."""

import pytest

from gleanery.cli import COMMANDS, main
from gleanery.sources.tables import table_path
from tests.support import make_zip

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main(list(map(str, args)))


@pytest.mark.parametrize(
    "command", [func.__name__.replace("_", "-") for func in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"usage: gleanery {command}" in capsys.readouterr().out


def test_ingests_archives_and_exports_files(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "owner__name.zip").write_bytes(
        make_zip({"t.csv": "A,b\n1,\n3,x"})
    )
    assert (
        run("ingest", "archives", tmp_path / "in", tmp_path / "warehouse", "--files")
        == 0
    )
    assert run("export", tmp_path / "warehouse", tmp_path / "out") == 0
    output_dir = tmp_path / "out/data/processed/kaggle/owner__name"
    assert (
        output_dir / "owner__name_processed.csv"
    ).read_text() == "a,b\n1,missing\n3,x\n"
    assert (output_dir / "metadata.json").exists()


def test_clean_csv_without_key_column(tmp_path, capsys):
    (tmp_path / "t.csv").write_text("size,y\n1,a\nNA,b\n4,c\n")
    assert (
        run("clean", tmp_path / "t.csv", tmp_path / "out", "--csv", "--target", "y")
        == 0
    )
    assert "2.5" in capsys.readouterr().out
    assert (
        run(
            "clean",
            tmp_path / "t.csv",
            tmp_path / "other",
            "--csv",
            "--require",
            "weight",
        )
        == 1
    )
    assert "no column named 'weight'" in capsys.readouterr().err
    assert run("clean", tmp_path / "t.csv", tmp_path / "out", "--csv") == 1
    assert "in use already" in capsys.readouterr().err


def test_stored_document_can_be_used_as_input_table(odd_dir, tmp_path, capsys):
    assert (
        run(
            "adopt",
            tmp_path / "warehouse",
            "--documents",
            table_path(odd_dir, "library_docs"),
        )
        == 0
    )
    assert run("audit", tmp_path / "warehouse", tmp_path / "out", "--document", 9) == 0
    assert "|duplicate_rows|22|0|" in capsys.readouterr().out.replace(" ", "")
    assert (
        run("audit", tmp_path / "warehouse", tmp_path / "other", "--document", 3) == 1
    )


def test_search_on_imported_catalog_matches_named_query(spark, odd_dir, tmp_path):
    assert (
        run(
            "adopt",
            tmp_path / "warehouse",
            "--documents",
            table_path(odd_dir, "library_docs"),
        )
        == 0
    )
    assert (
        run(
            "search",
            table_path(odd_dir, "user_requests"),
            tmp_path / "warehouse",
            tmp_path / "job",
        )
        == 0
    )
    assert (
        run("query", "search_documents", odd_dir, "--output", tmp_path / "query") == 0
    )
    job_rows, query_rows = (
        sorted(spark.read.parquet(str(tmp_path / name)).collect())
        for name in ("job", "query")
    )
    assert job_rows == query_rows != []
