"""Entry point for ``python -m watchloom``."""

from watchloom.cli import main

if __name__ == "__main__":
    main()
