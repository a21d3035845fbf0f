"""CLI entry point for the corpus jobs: ``python -m quarterclose.llm JOB --input DIR --output DIR``."""

from quarterclose.cli import main
from quarterclose.llm.queries import JOBS

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS))
