"""Registry of the jobs available from the CLI."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function
