"""CLI entry point for ``python -m chargegrid`` and ``spark-submit``."""

import sys

from chargegrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
