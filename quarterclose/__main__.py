"""CLI entry point for ``python -m quarterclose`` and ``spark-submit``."""

import sys

from quarterclose.cli import main

if __name__ == "__main__":
    sys.exit(main())
