"""CLI entry point for ``python -m patchloom`` and ``spark-submit patchloom/__main__.py``."""

import sys

from patchloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
