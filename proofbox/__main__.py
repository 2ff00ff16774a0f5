"""CLI entry point for ``python -m proofbox`` and ``spark-submit``."""

import sys

from proofbox.cli import main

if __name__ == "__main__":
    sys.exit(main())
