"""Entry point for ``python -m fareloom``."""

from fareloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
