"""Command-line interface that exposes each job as a subcommand and its parameters as options.

::

    python -m tierhouse warehouse_daily_run /data/source --location /data/warehouse --bizdate 2024-06-30
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tierhouse.conventions import Day
from tierhouse.plans.history import orders, partitions
from tierhouse.plans.landing import changes, sync
from tierhouse.plans.metadata import audits, catalog, imports, lineage
from tierhouse.plans.models import (
    daily_run,
    groups,
    live_sales,
    nightly,
    order_reports,
    periods,
    sales,
    status_sales,
)
from tierhouse.plans.quality import checks, discovery
from tierhouse.plans.reports import details, fulfilment, summaries
from tierhouse.plans.requests import delivery, forms
from tierhouse.plans.search import context, keywords, vectors
from tierhouse.runtime import build_session
from tierhouse.streaming import catalog as catalog_stream
from tierhouse.streaming import orders as order_streams
from tierhouse.streaming import sales as sales_stream

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(
        daily_run,
        nightly,
        sync,
        changes,
        sales,
        periods,
        status_sales,
        live_sales,
        groups,
        order_reports,
    ),
    *(
        forms,
        delivery,
        partitions,
        orders,
        details,
        summaries,
        fulfilment,
        checks,
        discovery,
    ),
    *(catalog, imports, lineage, audits, vectors, keywords, context),
    *(order_streams, sales_stream, catalog_stream),
)

# Maps parameter annotations to argparse type converters. Unsupported types can only be passed from Python.
_OPTION_TYPES = {
    str: str,
    str | None: str,
    Day: str,
    Day | None: str,
    int: int,
    int | None: int,
    float: float,
}


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all warehouse jobs."""
    parser = argparse.ArgumentParser(
        prog="tierhouse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(option, nargs="+", default=parameter.default)
    elif parameter.annotation in _OPTION_TYPES:
        option_type = _OPTION_TYPES[parameter.annotation]
        parser.add_argument(
            option,
            type=option_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job. The process exits with a non-zero status on failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = (jobs or all_jobs())[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
