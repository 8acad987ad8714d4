"""Entry point for running corpus jobs with ``python -m postlytics.llm`` or ``spark-submit``."""

import sys

from postlytics.cli import main
from postlytics.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS, name="postlytics.llm"))
