"""CLI entry point for ``python -m kilocast``."""

from kilocast.cli import main

main()
