"""Entry point for ``python -m reviewmart`` and for ``spark-submit``."""

import sys

from reviewmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
