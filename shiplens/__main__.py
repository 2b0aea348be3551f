"""CLI entry point for ``python -m shiplens`` and ``spark-submit``."""

import sys

from shiplens.cli import main

if __name__ == "__main__":
    sys.exit(main())
