"""CLI entry point for ``python -m codeassay`` and ``spark-submit``."""

from codeassay.cli import main

if __name__ == "__main__":
    main()
