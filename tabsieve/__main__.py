"""Entry point for ``python -m tabsieve`` and ``spark-submit``."""

from tabsieve.cli import main

if __name__ == "__main__":
    main()
