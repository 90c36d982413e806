"""Command-line interface with one subcommand per job and one argument per job parameter.

Credentials are read from the environment to keep them out of process lists and shell history.
"""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starforge import plans, streaming
from starforge.errors import StarforgeError
from starforge.registry import JOBS
from starforge.session import build_session
from starforge.sources.jdbc import Database
from starforge.sources.warehouse import short_lived_schemas

Jobs = Mapping[str, Callable[..., DataFrame]]

# Each of these environment variables holds a JSON object.
HEADERS_ENV_VAR = "STARFORGE_HTTP_HEADERS"
JDBC_PROPERTIES_ENV_VAR = "STARFORGE_JDBC_PROPERTIES"

_HELP = {
    "data_dir": "folder that holds the input tables as NAME.parquet",
    "database": f"JDBC address of the target; credentials come from ${JDBC_PROPERTIES_ENV_VAR}",
    "endpoint": f"address of the service; request headers come from ${HEADERS_ENV_VAR}",
    "extract": "which staged tables to compare: 'next' or 'staged'",
    "interval": "keep running and look for new files this often, as in '1 minute'",
    "json_path": "file, folder or pattern of files that each hold one JSON array",
    "load_id": "name of this load; a restart under it skips the tables that are finished",
    "output": "folder for the tables and files that the job writes",
    "pages": "number of requests to send",
    "staging": "folder for the landed records and the CSV files; by default inside the output",
    "strict": "fail on bad input instead of setting it aside",
    "tokenizer_dir": "folder of vocabulary files; by default $TOKENIZER_DIR",
}


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if "sql" not in module.name.rpartition(".")[2].split("_"):
                importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with subcommands derived from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="starforge", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_available_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "headers"):
                _add_argument(subparser, parameter)
        subparser.add_argument(
            "--result", help="new folder for all result rows, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Jobs | None = None,
) -> int:
    """Run one job, write its result or show the first rows, and return the exit status."""
    jobs = jobs or get_available_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    spark = spark or build_session()
    if "headers" in inspect.signature(job).parameters:
        options["headers"] = _read_env_secrets(HEADERS_ENV_VAR)
    if options.get("database"):
        options["database"] = Database(
            spark, options["database"], _read_env_secrets(JDBC_PROPERTIES_ENV_VAR)
        )
    with short_lived_schemas(spark):
        try:
            result = job(spark, **options)
        except (StarforgeError, AnalysisException) as error:
            print(f"{job.__name__} failed: {error}", file=sys.stderr)
            return 1
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show(truncate=40)
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = _HELP[parameter.name]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=help_text)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        arg_type = int if parameter.annotation is int else str
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def _read_env_secrets(env_var: str) -> dict[str, str]:
    return json.loads(os.environ.get(env_var, "{}"))
