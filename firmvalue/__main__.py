"""CLI entry point for ``python -m firmvalue`` and ``spark-submit``."""

import sys

from firmvalue.cli import main

if __name__ == "__main__":
    sys.exit(main())
