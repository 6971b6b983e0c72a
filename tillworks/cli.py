"""Command-line interface: ``python -m tillworks JOB DATA_DIR [options]``.

Each job's options are generated from its signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillworks.errors import TillworksError
from tillworks.plans import (
    baskets,
    customers,
    dashboard,
    evaluation,
    exploration,
    forecasting,
    ingest,
    intake,
    line_models,
    order_models,
    profitability,
    retention,
)
from tillworks.runtime import scratch_scope
from tillworks.session import build_session
from tillworks.streaming import jobs as streams

Modules = Sequence[ModuleType]

_JOB_MODULES = (
    *(
        ingest,
        intake,
        dashboard,
        exploration,
        customers,
        baskets,
        forecasting,
        evaluation,
    ),
    *(profitability, retention, line_models, order_models, streams),
)


def discover_jobs(
    modules: Modules = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(modules: Modules = _JOB_MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="store the returned table as Parquet at a new path"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument("--master", help="the Spark master, such as local[8]")
    return parser


def main(argv: Sequence[str] | None = None, modules: Modules = _JOB_MODULES) -> int:
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_path = options.pop("result")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="tillworks: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    try:
        with scratch_scope(spark):
            result_df = job(spark, **options)
            if result_path:
                result_df.write.parquet(result_path)
                result_df = spark.read.parquet(result_path)
            if rows_to_show:
                result_df.show(rows_to_show, truncate=False)
    except TillworksError as error:
        print(f"tillworks: {error}", file=sys.stderr)
        return 1
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
