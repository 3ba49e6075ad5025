"""The entry point for `python -m clickledger` and for spark-submit."""

from clickledger.cli import main

main()
