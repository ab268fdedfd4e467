"""Entry point for ``python -m millrace.llm`` and ``spark-submit``."""

from collections.abc import Sequence

from millrace.cli import run_job
from millrace.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified by the command-line arguments."""
    run_job(jobs.JOBS, argv, prog="millrace.llm", description=jobs.__doc__)


if __name__ == "__main__":
    main()
