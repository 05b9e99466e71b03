"""CLI entry point. Run ``python -m headwire``, or pass this file to ``spark-submit``."""

from headwire.cli import main

if __name__ == "__main__":
    main()
