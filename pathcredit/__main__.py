"""Entry point for ``python -m pathcredit`` and for spark-submit."""

from pathcredit.cli import main

if __name__ == "__main__":
    main()
