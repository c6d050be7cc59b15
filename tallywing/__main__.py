"""Entry point for ``python -m tallywing`` and for ``spark-submit``."""

import sys

from tallywing.cli import main

if __name__ == "__main__":
    sys.exit(main())
