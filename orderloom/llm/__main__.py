"""Report entry point for `python -m orderloom.llm` and `spark-submit orderloom/llm/__main__.py`."""

from orderloom.llm.cli import main

main()
