"""Entry point for ``python -m ledgerspark`` and ``spark-submit``."""

import sys

from ledgerspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
