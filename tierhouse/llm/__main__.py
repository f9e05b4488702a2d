"""CLI entry point for corpus jobs: ``python -m tierhouse.llm exact_copies /data/corpus --output /data/copies``."""

from tierhouse.cli import main
from tierhouse.llm import jobs

main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
