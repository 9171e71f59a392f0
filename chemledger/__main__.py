"""CLI entry point for ``python -m chemledger`` and ``spark-submit``."""

from chemledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
