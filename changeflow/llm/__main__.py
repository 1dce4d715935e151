"""CLI entry point for the corpus queries: `python -m changeflow.llm --help`."""

from changeflow.cli import main
from changeflow.llm import queries
from changeflow.plans.catalog import all_plans

if __name__ == "__main__":
    main(plans=all_plans([queries]))
