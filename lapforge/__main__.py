"""CLI entry point for ``python -m lapforge`` and ``spark-submit``."""

from lapforge.cli import main

if __name__ == "__main__":
    main()
