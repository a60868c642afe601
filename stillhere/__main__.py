"""CLI entry point for ``python -m stillhere`` and ``spark-submit``."""

import sys

from stillhere.cli import main

if __name__ == "__main__":
    sys.exit(main())
