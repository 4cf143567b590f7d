"""The jobs that a team runs on the logs of a model that predicts whether a batted ball is caught.

A job is a function `(spark, data_dir, **settings)` that returns a DataFrame. It reads its inputs
from `data_dir` (see `modelvane.sources.tables`). A job that saves tables takes `catalog` and `schema`
(see `Namespace.open`). Unless a job says otherwise:

- days are UTC days of the event time, and a job that groups by them leaves out rows without one;
- repeated rows count, and text compares exactly;
- null, NaN and infinities are missing values;
- accuracy is taken over the rows that have both a prediction and a label.

Beside a job may lie `<job>.sql`, the same result in plain DuckDB SQL, which the tests compare it with.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every job by name: the public functions of each topic's `jobs` module."""
    topics = [found.name for found in pkgutil.iter_modules(__path__) if found.ispkg]
    modules = [importlib.import_module(f"{__name__}.{topic}.jobs") for topic in topics]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """The public functions that a module defines."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(job: Job) -> str | None:
    """The job's result as one DuckDB query over views named like the input tables, if SQL can state it.

    One SQL file may read from another by its name; that one is then put in front as a common table expression.
    """
    folders = Path(__file__).parent, Path(inspect.getfile(job)).parent
    files = {
        path.stem: path
        for path in (*folders[0].rglob("*.sql"), *folders[1].glob("*.sql"))
    }
    needed: dict[str, str] = {}

    def include(name: str) -> None:
        text = files[name].read_text(encoding="utf-8")
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", text):
            if source in files:
                include(source)
        needed.setdefault(name, f"{name} AS (\n{text})")

    if job.__name__ not in files:
        return None
    include(job.__name__)
    return "WITH " + ",\n".join(needed.values()) + f"\nSELECT * FROM {job.__name__}"
