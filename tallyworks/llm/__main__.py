"""Run a corpus job: `python -m tallyworks.llm <job> <data_dir> [options]`."""

from tallyworks.cli import main
from tallyworks.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
