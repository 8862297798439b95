"""Run a corpus job from the command line: ``python -m lendwright.llm <job> ...``."""

import sys

from lendwright.cli import main
from lendwright.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
