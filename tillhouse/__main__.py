"""CLI entry point. Run ``python -m tillhouse --help``, or pass this file to ``spark-submit``."""

from tillhouse.cli import main

main()
