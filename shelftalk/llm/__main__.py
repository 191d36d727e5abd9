"""Command-line entry point: ``python -m shelftalk.llm JOB DATA_DIR [options]``."""

from shelftalk.cli import main
from shelftalk.llm import jobs
from shelftalk.registry import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
