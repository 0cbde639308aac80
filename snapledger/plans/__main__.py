"""``python -m snapledger.plans``: list the plans, or run one and write its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapledger.plans import (
    differences,
    estimates,
    history,
    intake,
    integration,
    maintenance,
    replay,
    reports,
    streams,
)
from snapledger.session import session_builder
from snapledger.sources.datasets import check_no_path_overlap, write_dataset

TOPICS = (
    integration,
    intake,
    differences,
    replay,
    maintenance,
    reports,
    history,
    estimates,
    streams,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions keyed by name, in ``TOPICS`` order."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    plans = all_plans()
    parser = argparse.ArgumentParser(
        prog="python -m snapledger.plans",
        description="Run a ready-made plan over a folder of tables.",
        epilog="\n".join(f"{name}\n    {plan.__doc__}" for name, plan in plans.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=list(plans), metavar="plan", help="one of those below"
    )
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("output", help="the folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = session_builder(f"snapledger {args.plan}").getOrCreate()
    check_no_path_overlap(spark, args.output, args.data_dir)
    result = write_dataset(plans[args.plan](spark, args.data_dir), args.output)
    print(f"{result.count()} rows written to {args.output}")


if __name__ == "__main__":
    main()
