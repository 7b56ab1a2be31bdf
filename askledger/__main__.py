"""Entry point for `python -m askledger` and `spark-submit`."""

from askledger.cli import main

if __name__ == "__main__":
    main()
