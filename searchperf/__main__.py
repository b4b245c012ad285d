"""CLI entry point for `python -m searchperf` and spark-submit."""

from searchperf.cli import main

if __name__ == "__main__":
    main()
