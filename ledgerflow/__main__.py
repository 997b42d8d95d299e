"""Entry point for ``python -m ledgerflow`` and ``spark-submit``."""

import sys

from ledgerflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
