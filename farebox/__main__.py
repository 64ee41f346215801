"""Entry point for `python -m farebox` and spark-submit."""

from farebox.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
