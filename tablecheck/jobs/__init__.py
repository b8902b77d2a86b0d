"""Built-in jobs for a maintenance inventory warehouse stored as a directory of Parquet tables.

A job is a function that takes ``(spark, data_dir)`` and returns its report as a DataFrame. It specifies
the tables, columns and thresholds, and delegates processing to the rest of the library. Jobs that persist
data also take ``out_dir``, and rerunning with the same directory resumes from the stored state.
If ``out_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name and ordered by module."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                list(inspect.signature(function).parameters)[:2]
                == ["spark", "data_dir"]
                and name[0] != "_"
            ):
                jobs[name] = function
    return jobs
