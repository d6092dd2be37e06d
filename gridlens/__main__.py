"""Entry point for ``python -m gridlens`` and for spark-submit."""

from gridlens.cli import main

if __name__ == "__main__":
    main()
