"""Entry point for `python -m playshelf.llm`, with one subcommand per function in `queries`."""

from playshelf.cli import main
from playshelf.jobs import jobs_in

main(jobs=jobs_in("playshelf.llm.queries"))
