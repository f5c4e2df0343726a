"""Run the CLI with ``python -m quoteflow`` or by passing this file to ``spark-submit``."""

from quoteflow.cli import main

if __name__ == "__main__":
    main()
