"""CLI entry point for `python -m pricetide` and spark-submit."""

import sys

from pricetide.cli import main

if __name__ == "__main__":
    sys.exit(main())
