"""Entry point for `python -m platewatch` and `spark-submit`."""

from platewatch.cli import main

if __name__ == "__main__":
    main()
