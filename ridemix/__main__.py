"""Entry point for ``python -m ridemix`` and ``spark-submit``."""

import sys

from ridemix.cli import main

if __name__ == "__main__":
    sys.exit(main())
