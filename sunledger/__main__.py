"""Entry point for `python -m sunledger` and `spark-submit`."""

from sunledger.cli import main

main()
