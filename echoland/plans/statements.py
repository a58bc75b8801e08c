"""DuckDB reference statements, stored next to the queries to compute their results independently.

Within a statement, ``${name}`` expands to the named statement as a parenthesized subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


def load_statement(name: str) -> str:
    """Return a statement's fully expanded SQL. It expects a view named after each landed table."""
    return expand_statement_refs(_files()[name].read_text(encoding="utf-8"))


def expand_statement_refs(sql: str) -> str:
    """Replace each ``${name}`` reference in the SQL with the named statement."""
    template = Template(sql)
    subqueries = {
        name: f"({load_statement(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)


def list_statement_names() -> list[str]:
    return sorted(_files())


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
