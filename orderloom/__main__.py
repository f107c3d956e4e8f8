"""CLI entry point for `python -m orderloom` and `spark-submit orderloom/__main__.py`."""

import sys

from orderloom.cli import main

sys.exit(main())
