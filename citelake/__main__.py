"""CLI entry point for `python -m citelake` and `spark-submit`."""

from citelake.cli import main

if __name__ == "__main__":
    main()
