"""CLI entry point. Run with `python -m bellwether`, or pass this file to spark-submit."""

import sys

from bellwether.cli import main

sys.exit(main())
