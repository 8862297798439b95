"""CLI entry point for ``python -m lendwright`` and ``spark-submit``."""

import sys

from lendwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
