"""CLI entry point. This file can also be passed to ``spark-submit``."""

from loadbay.cli import main

main()
