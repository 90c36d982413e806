"""Run a job with ``python -m starforge``, or pass this file to ``spark-submit``."""

import sys

from starforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
