"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each is stored in `sql/<query>.sql` next to the query's code and may use the shared definitions in
`model/sql/definitions.sql`. They favour obvious correctness over performance. The tests run
them against views named after the input tables and compare the results with Spark's.
"""

from importlib.resources import files

_DEFINITIONS = "definitions"


def load_specs() -> dict[str, str]:
    """Load the runnable reference SQL for every query that has it, keyed by query name."""
    sql_dirs = (
        package / "sql" for package in files("landfall").iterdir() if package.is_dir()
    )
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
    return {
        name: with_definitions(sql)
        for name, sql in statements.items()
        if name != _DEFINITIONS
    }


def with_definitions(statement: str) -> str:
    """Prepend the shared SQL definitions to a statement."""
    definitions = files("landfall.model") / "sql" / f"{_DEFINITIONS}.sql"
    return f"{definitions.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
