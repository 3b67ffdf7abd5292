"""CLI entry point. Run ``python -m tallyspan``, or pass this file to spark-submit."""

import sys

from tallyspan.cli import main

if __name__ == "__main__":
    sys.exit(main())
