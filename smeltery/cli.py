"""The command line: one subcommand per job, with the job's parameters as options."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery import plans, streaming
from smeltery.runtime.session import build_session
from smeltery.sources.streams import StreamOptions


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameter is ``spark``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder instead"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        parse = datetime.fromisoformat if param_type is datetime else param_type
        if param_type is StreamOptions:
            _add_parameters(parser, StreamOptions)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif default is not parameter.empty:
            parser.add_argument(
                flag, type=parse, default=default, help="default: %(default).60s"
            )
        elif name != "spark":
            parser.add_argument(flag, type=parse, required=True)


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    return {
        name: (
            StreamOptions(**_build_kwargs(StreamOptions, args))
            if parameter.annotation is StreamOptions
            else getattr(args, name)
        )
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then print or save its result."""
    args = build_parser().parse_args(argv)
    job = discover_jobs()[args.job]
    result_df = job(build_session(), **_build_kwargs(job, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
