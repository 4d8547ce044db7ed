"""CLI entry point for ``python -m cohortlab`` and ``spark-submit``."""

from cohortlab.cli import main

if __name__ == "__main__":
    main()
