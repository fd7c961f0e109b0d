"""Run a job or a report on a folder of tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicferry.plans import (
    audits,
    backfills,
    consuming,
    monitoring,
    publishing,
    schemas,
    upkeep,
)
from topicferry.sinks.tables import VersionedTable

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        publishing,
        backfills,
        schemas,
        consuming,
        audits,
        monitoring,
        upkeep,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its job output or report table to ``WORK_DIR/NAME``."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"topicferry {args.name}").getOrCreate()
    plan = PLANS[args.name]
    work_dir = f"{args.work_dir}/{args.name}"
    if "work_dir" in inspect.signature(plan).parameters:
        plan(spark, args.data_dir, work_dir=work_dir)
    else:
        VersionedTable(spark, work_dir).replace(plan(spark, args.data_dir))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicferry-run", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, plan in PLANS.items():
        help_text = inspect.getdoc(plan)
        add_arg = subparsers.add_parser(
            name, help=help_text, description=help_text
        ).add_argument
        add_arg(
            "--data-dir", required=True, help="the folder of Parquet tables to read"
        )
        add_arg(
            "--work-dir",
            required=True,
            help=f"outputs and progress go to WORK_DIR/{name}",
        )
    return parser
