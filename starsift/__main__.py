"""Entry point for running jobs with ``python -m starsift`` or ``spark-submit``."""

from starsift.cli import main

if __name__ == "__main__":
    main()
