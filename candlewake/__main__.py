"""Entry point for `python -m candlewake` and `spark-submit`."""

from candlewake.cli import main

main()
