"""Run with `python -m quotemill`, or pass this file to `spark-submit`."""

from quotemill.cli import main

if __name__ == "__main__":
    main()
