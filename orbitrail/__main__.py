"""Entry point for ``python -m orbitrail`` and for ``spark-submit``."""

from orbitrail.cli import main

if __name__ == "__main__":
    main()
