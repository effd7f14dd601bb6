"""Command-line entry point."""

from foliotrail.cli import main

if __name__ == "__main__":
    main()
