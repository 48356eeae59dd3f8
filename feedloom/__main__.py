"""The entry point for ``python -m feedloom`` and ``spark-submit``."""

from feedloom.cli import main

if __name__ == "__main__":
    main()
