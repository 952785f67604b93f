"""Entry point for ``python -m courtbook.llm`` and for spark-submit."""

from courtbook.cli import main
from courtbook.llm.jobs import JOBS_BY_TOPIC

if __name__ == "__main__":
    main(topics=JOBS_BY_TOPIC)
