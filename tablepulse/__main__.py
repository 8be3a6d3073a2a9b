"""Entry point for ``python -m tablepulse`` and ``spark-submit``."""

import sys

from tablepulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
