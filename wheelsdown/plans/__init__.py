"""Predefined queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the
job's output; the data directory is never modified. Queries that can be expressed in SQL have a
``.sql`` file of the same name in their package. These files contain DuckDB SQL, written for
clarity rather than scale, which the tests use as the reference for the query's result.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files


def all_queries() -> dict[str, Callable]:
    """Return the public query functions of all subpackages, keyed by name."""
    subpackages = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = [
        import_module(f"{subpackage.name}.queries") for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    definitions = (files(__name__) / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
