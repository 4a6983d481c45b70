"""Entry point for ``python -m gaugeline``."""

from gaugeline.cli import main

if __name__ == "__main__":
    main()
