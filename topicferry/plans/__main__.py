"""Entry point for ``python -m topicferry.plans`` and ``spark-submit``."""

from topicferry.plans.cli import main

if __name__ == "__main__":
    main()
