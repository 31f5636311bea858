"""CLI entry point for ``python -m labcohort`` and ``spark-submit``."""

from labcohort.cli import main

if __name__ == "__main__":
    main()
