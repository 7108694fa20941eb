"""CLI entry point for ``python -m domuscope`` and ``spark-submit``."""

from domuscope.cli import main

if __name__ == "__main__":
    main()
