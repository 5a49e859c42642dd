"""CLI entry point for `python -m insightmill` and spark-submit."""

from insightmill.cli import main

if __name__ == "__main__":
    main()
