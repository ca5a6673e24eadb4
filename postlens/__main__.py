"""Entry point for `python -m postlens`."""

from postlens.cli import main

main()
