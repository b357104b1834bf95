"""Command-line interface: `python -m manchete JOB ...` runs any job in `manchete.plans`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from manchete.plans import (
    catalogue,
    embeddings,
    feeds,
    ingest,
    live,
    reading,
    recommending,
    refresh,
    reports,
    training,
)
from manchete.session import build_session

_PLAN_MODULES = (
    ingest,
    refresh,
    catalogue,
    reading,
    training,
    recommending,
    feeds,
    reports,
    embeddings,
    live,
)


def jobs(
    modules: Sequence[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif parameter.default is False:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag,
            type=type(parameter.default),
            default=parameter.default,
            help="default: %(default)s",
        )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "manchete", description="Run a ready-made Spark job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to",
            help="a new folder for the result as Parquet; by default it is previewed",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _PLAN_MODULES
) -> None:
    """Run one job, and save or preview its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("manchete").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show()
