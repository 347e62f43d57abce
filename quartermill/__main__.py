"""CLI entry point for ``python -m quartermill`` and ``spark-submit``."""

import sys

from quartermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
