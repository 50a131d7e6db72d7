"""CLI entry point for the text jobs: ``python -m oddsmith.llm JOB DATA_DIR``."""

from oddsmith.cli import main
from oddsmith.jobs import discover_jobs
from oddsmith.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
