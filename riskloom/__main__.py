"""CLI entry point: ``python -m riskloom`` or ``spark-submit riskloom/__main__.py``."""

import sys

from riskloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
