"""Entry point for `python -m playshelf` and for spark-submit."""

from playshelf.cli import main

main()
