"""Entry point for ``python -m marginbook`` and ``spark-submit``."""

from marginbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
