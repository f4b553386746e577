"""Command-line entry point for the corpus jobs: ``python -m floodsift.llm``."""

import sys

from pyspark.sql import DataFrame

from floodsift.cli import main, get_public_functions, requires_only_data_dir
from floodsift.llm import jobs

JOBS = {
    name: job
    for name, job in get_public_functions([jobs], DataFrame).items()
    if requires_only_data_dir(job)
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS, watchers={}))
