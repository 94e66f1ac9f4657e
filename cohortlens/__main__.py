"""Entry point for ``python -m cohortlens`` and spark-submit."""

from cohortlens.cli import main

main()
