"""Entry point for ``python -m lapcast`` and for ``spark-submit``."""

import sys

from lapcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
