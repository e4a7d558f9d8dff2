"""Command-line entry point: ``python -m feescope.llm JOB --data FOLDER [--output FOLDER]``."""

from feescope.__main__ import main
from feescope.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
