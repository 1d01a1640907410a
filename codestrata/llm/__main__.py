"""Command-line entry point: ``python -m codestrata.llm JOB ...``"""

from codestrata.cli import main
from codestrata.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
