"""DuckDB reference queries that compute the plans' expected results from the input tables.

The queries share no code with the plans and are not tuned for scale, so they independently check both the
plans' logic and their optimizations. `$name` in a query expands to the contents of `shared/name.sql`.
"""

from importlib.resources import files
from string import Template


def load_reference_queries() -> dict[str, str]:
    """Load the reference query for each plan with an exact result, keyed by plan name."""
    sql_files = {
        file.name: file
        for file in files(__package__).iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name.removesuffix(".sql"): expand_sql_template(
            sql_files[name].read_text("utf-8")
        )
        for name in sorted(sql_files)
    }


def expand_sql_template(query: str) -> str:
    """Recursively replace `$name` placeholders with the shared SQL fragments."""
    template = Template(query)
    shared_dir = files(__package__) / "shared"
    fragments = {
        name: expand_sql_template((shared_dir / f"{name}.sql").read_text("utf-8"))
        for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
