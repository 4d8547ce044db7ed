"""CLI entry point for ``python -m cohortlab.llm``: list, describe or run corpus jobs."""

from cohortlab.cli import main
from cohortlab.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
