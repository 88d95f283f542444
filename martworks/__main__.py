"""CLI entry point for ``python -m martworks`` and ``spark-submit``."""

from martworks.cli import main

if __name__ == "__main__":
    main()
