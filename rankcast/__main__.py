"""CLI entry point for ``python -m rankcast`` and ``spark-submit``."""

import sys

from rankcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
