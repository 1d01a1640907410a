"""Entry point for running the CLI with ``python -m codestrata`` or ``spark-submit``."""

from codestrata.cli import main

if __name__ == "__main__":
    main()
