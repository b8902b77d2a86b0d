"""CLI entry point for ``python -m tablecheck`` and ``spark-submit``."""

import sys

from tablecheck.cli import main

sys.exit(main())
