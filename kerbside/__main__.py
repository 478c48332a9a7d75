"""Command-line entry point."""

from kerbside.cli import main

main()
