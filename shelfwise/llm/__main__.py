"""Run a corpus job: ``python -m shelfwise.llm <job> <data_dir> [options]``."""

from shelfwise.cli import get_module_jobs, main
from shelfwise.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
