"""CLI entry point for ``python -m billfold`` and ``spark-submit``."""

from billfold.cli import main

if __name__ == "__main__":
    main()
