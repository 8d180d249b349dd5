"""CLI entry point for ``python -m lendmart`` and ``spark-submit``."""

import sys

from lendmart.cli import main

sys.exit(main())
