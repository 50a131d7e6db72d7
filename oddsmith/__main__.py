"""CLI entry point for ``python -m oddsmith`` and ``spark-submit oddsmith/__main__.py``."""

from oddsmith.cli import main

if __name__ == "__main__":
    main()
