"""CLI entry point for the corpus plans: ``python -m tabsieve.llm <plan> <data_dir> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from tabsieve.console import preview
from tabsieve.llm.plans import PLANS
from tabsieve.session import session_builder
from tabsieve.sources.results import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run a plan on a data folder and store its rows as Parquet in <output>/<plan>."""
    parser = argparse.ArgumentParser(
        prog="python -m tabsieve.llm",
        description=main.__doc__,
        epilog="plans:\n"
        + "\n".join(
            f"  {name}\n      {inspect.getdoc(plan)}" for name, plan in PLANS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("plan", choices=PLANS, metavar="plan")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    result_df = PLANS[args.plan](
        session_builder(args.plan).getOrCreate(), args.data_dir
    )
    preview(write_parquet(result_df, f"{args.output}/{args.plan}"), 20, args.plan)


if __name__ == "__main__":
    main()
