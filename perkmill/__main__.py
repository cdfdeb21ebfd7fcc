"""Entry point for ``python -m perkmill`` and ``spark-submit``."""

from perkmill.cli import main

if __name__ == "__main__":
    main()
