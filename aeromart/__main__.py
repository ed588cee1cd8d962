"""CLI entry point for ``python -m aeromart`` and ``spark-submit``."""

import sys

from aeromart.cli import main

if __name__ == "__main__":
    sys.exit(main())
