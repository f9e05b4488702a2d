"""Entry point for ``python -m tierhouse``."""

from tierhouse.cli import main

main()
