"""CLI entry point for ``python -m fleetwear`` and ``spark-submit``."""

from fleetwear.cli import main

if __name__ == "__main__":
    main()
