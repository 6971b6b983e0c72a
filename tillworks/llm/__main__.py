"""CLI entry point for the corpus jobs: ``python -m tillworks.llm JOB DATA_DIR [options]``."""

import sys

from tillworks.cli import main
from tillworks.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
