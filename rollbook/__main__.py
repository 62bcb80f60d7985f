"""CLI entry point. Run ``python -m rollbook``, or pass this file to ``spark-submit``."""

import sys

from rollbook.cli import main

sys.exit(main())
