"""Text-processing CLI entry point for ``python -m codeassay.llm`` and ``spark-submit``."""

from codeassay.llm.cli import main

if __name__ == "__main__":
    main()
