"""Entry point for ``python -m courtbook`` and for spark-submit."""

from courtbook.cli import main

if __name__ == "__main__":
    main()
