"""Run a corpus job from the command line: ``python -m metricloom.llm JOB DATA [--save FOLDER]``."""

from metricloom.cli import get_module_jobs, main
from metricloom.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
