"""Run a corpus operator with ``python -m headwire.llm``, or pass this file to ``spark-submit``."""

from headwire.llm.cli import main

if __name__ == "__main__":
    main()
