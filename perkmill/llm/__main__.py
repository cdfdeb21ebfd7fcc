"""Entry point for ``python -m perkmill.llm`` and ``spark-submit``."""

from perkmill.llm.cli import main

if __name__ == "__main__":
    main()
