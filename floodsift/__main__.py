"""Entry point for ``python -m floodsift`` and ``spark-submit``."""

import sys

from floodsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
