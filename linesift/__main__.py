"""CLI entry point. Run `python -m linesift`, or pass this file to `spark-submit`."""

from linesift.cli import main

if __name__ == "__main__":
    main()
