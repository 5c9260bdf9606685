"""Reference queries that reproduce the exact results in plain DuckDB SQL over the corpus tables."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the query from the packaged ``<name>.sql`` file."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
