"""Command-line entry point for the corpus jobs: ``python -m starforge.llm JOB DATA_DIR``."""

import sys

from starforge import cli
from starforge.llm import queries

sys.exit(cli.main(jobs={job.__name__: job for job in queries.JOBS}))
