"""Command-line entry point for the corpus jobs: ``python -m paysieve.llm``."""

from paysieve.cli import main
from paysieve.llm.jobs import JOBS

COMMANDS = {job.__name__: job for job in JOBS}

if __name__ == "__main__":
    main(
        commands=COMMANDS,
        prog="paysieve.llm",
        about="Prepare text corpora for training.",
    )
