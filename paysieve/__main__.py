"""CLI entry point for ``python -m paysieve`` and ``spark-submit``."""

from paysieve.cli import main

if __name__ == "__main__":
    main()
