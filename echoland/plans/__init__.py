"""Named queries over a directory of landed tables. Each is a function of (spark, tables).

Queries that write data also accept an ``output`` directory, which defaults to a new one in the
cluster's shared scratch space. Queries expressible in SQL have a DuckDB statement of the same name
alongside them, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "inventory",
    "quality",
    "features",
    "maps",
    "models",
    "corpus",
    "runs",
    "streams",
)


def get_all_queries(
    topics: Sequence[str] = TOPICS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions keyed by name, in topic order."""
    return {
        name: query
        for module in (import_module(f"{__name__}.{topic}.queries") for topic in topics)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
