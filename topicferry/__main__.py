"""Entry point for ``python -m topicferry`` and ``spark-submit``."""

from topicferry.cli import main

if __name__ == "__main__":
    main()
