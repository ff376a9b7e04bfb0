"""CLI entry point for the corpus plans: `python -m stepwell.llm <plan> <data_dir> [options]`."""

from stepwell.cli import main
from stepwell.llm import plans
from stepwell.plans import discover_plans

main(plans=discover_plans(plans))
