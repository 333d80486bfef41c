"""CLI entry point: ``python -m playframe --help``."""

import sys

from playframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
