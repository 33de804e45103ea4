"""DuckDB reference SQL over `documents`, defining the expected output of queries that have an exact result."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__package__) / f"{name}.sql").read_text("utf-8")
