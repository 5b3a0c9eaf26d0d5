"""Corpus CLI entry point for ``python -m firmvalue.llm`` and ``spark-submit``."""

import sys

from firmvalue.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
