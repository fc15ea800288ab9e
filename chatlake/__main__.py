"""CLI entry point for ``python -m chatlake`` and ``spark-submit``."""

from chatlake.cli import main

if __name__ == "__main__":
    main()
