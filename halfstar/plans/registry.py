"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.plans import (
    diagnostics,
    learning,
    live,
    modelling,
    profiling,
    splitting,
)

QUERY_MODULES = (splitting, profiling, modelling, diagnostics, learning, live)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
