"""CLI with one subcommand per job or query, and options derived from its signature."""

import argparse
import inspect
import tempfile
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from changeflow.plans.catalog import all_plans
from changeflow.session import build_session
from changeflow.sources.output import Output
from changeflow.sources.scratch import set_local_default

PREVIEW_ROWS = 20

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def build_parser(plans: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="changeflow", description="Run a job or query on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, plan in (plans or all_plans()).items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="folder to publish to; without it, preview the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        _add_job_options(subparser, plan)
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, plan: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(plan).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        value_type = int if parameter.annotation is int else str
        if parameter.annotation is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            subparser.add_argument(flag, type=value_type, required=True)
        else:
            subparser.add_argument(
                flag,
                type=value_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None, plans: JobRegistry | None = None) -> None:
    """Run one job, and publish or preview its result."""
    options = vars(build_parser(plans).parse_args(argv))
    plan, input_dir, output_dir = (
        options.pop(name) for name in ("plan", "input", "output")
    )
    spark = build_session(options.pop("master"))
    set_local_default(tempfile.gettempdir())

    if output_dir is None:
        plan(spark, input_dir, **options).show(PREVIEW_ROWS, truncate=40)
        return
    if "output_dir" in inspect.signature(plan).parameters:
        plan(spark, input_dir, output_dir, **options)
    else:
        Output(spark, output_dir).publish(
            **{plan.__name__: plan(spark, input_dir, **options)}
        )

    output = Output(spark, output_dir)
    print(f"Published version {output.version} of {output.path}")
    for name, table in sorted(output.tables.items()):
        print(f"  {name}: {', '.join(table.folders)}")
