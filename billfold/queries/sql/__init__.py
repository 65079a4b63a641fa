"""DuckDB statements that say independently what the queries return; the tests compare the two.

A statement reads the input tables as views under their names, and ``{{name}}`` stands for ``parts/name.sql``.
"""

import re
from importlib.resources import files


def get_statement(name: str) -> str:
    """The SQL for the query of this name."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda part: f"(\n{get_statement(f'parts/{part[1]}')})", text
    )


def list_statement_names() -> list[str]:
    """The names of all queries that have SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
