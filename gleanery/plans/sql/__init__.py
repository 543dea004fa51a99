"""Independent reference implementations of the queries in DuckDB SQL, over views named after the tables."""

from importlib import resources


def load_duckdb_statements(package: str = __name__) -> dict[str, str]:
    """Load the statement from each ``.sql`` file in a package, keyed by query name."""
    files = sorted(resources.files(package).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
