"""Entry point for `python -m pledgebook` and for `spark-submit`."""

from pledgebook.cli import main

if __name__ == "__main__":
    main()
