"""Entry point for `python -m clearbook` and `spark-submit`."""

from clearbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
