"""CLI entry point for `python -m arcwise`."""

import sys

from arcwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
