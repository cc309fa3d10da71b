"""Entry point for ``python -m starloom`` and ``spark-submit starloom/__main__.py``."""

import sys

from starloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
