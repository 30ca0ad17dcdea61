"""CLI entry point for ``python -m coppice`` and ``spark-submit``."""

from coppice.cli import main

main()
