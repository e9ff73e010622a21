"""CLI entry point for the corpus jobs: ``python -m starsift.llm JOB DATA_DIR [options]``."""

from starsift.cli import main
from starsift.llm import jobs

if __name__ == "__main__":
    main(areas=[jobs])
