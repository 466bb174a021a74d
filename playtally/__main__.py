"""Entry point for ``python -m playtally`` and ``spark-submit``."""

from playtally.cli import main

main()
