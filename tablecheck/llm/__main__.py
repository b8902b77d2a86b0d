"""Entry point for running corpus jobs with ``python -m tablecheck.llm`` or ``spark-submit``."""

import sys

from tablecheck.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
