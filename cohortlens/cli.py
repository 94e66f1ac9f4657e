"""Run one of the library's jobs on a folder of input tables."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortlens.catalog import JOBS
from cohortlens.session import build_session
from cohortlens.storage.filesystem import Location
from cohortlens.storage.tables import StoredTable

_CLI_ARG_TYPES = {int: int, float: float, str: str, str | None: str}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job-specific parameter."""
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result-table",
            metavar="FOLDER",
            help="also store the returned rows as a table there",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many returned rows to print",
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_table = options.pop("result_table")
    n_preview_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)

    spark = build_session()
    result_df = job(spark, **options)
    if result_table is not None:
        result_df = StoredTable(Location(spark, result_table)).replace(result_df)
    if n_preview_rows:
        result_df.show(n_preview_rows, truncate=40)


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if dataclasses.is_dataclass(parameter.default):
            parser.set_defaults(**{parameter.name: parameter.default})
            for name, value in dataclasses.asdict(parameter.default).items():
                kwargs = {
                    "action": _SetField,
                    "dest": parameter.name,
                    "const": name,
                    "metavar": name.upper(),
                }
                parser.add_argument(
                    _to_option_flag(name),
                    type=type(value),
                    help=f"default: {value}",
                    **kwargs,
                )
            continue
        is_required = parameter.default is parameter.empty
        if parameter.annotation is bool:
            type_kwargs = {"action": "store_true"}
        elif parameter.annotation in _CLI_ARG_TYPES:
            type_kwargs = {
                "type": _CLI_ARG_TYPES[parameter.annotation],
                "help": None if is_required else "default: %(default)s",
            }
        else:
            type_kwargs = {
                "type": pkgutil.resolve_name,
                "metavar": "MODULE:NAME",
                "help": "a Python object to import",
            }
        parser.add_argument(
            _to_option_flag(parameter.name),
            default=parameter.default,
            required=is_required,
            **type_kwargs,
        )


def _to_option_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


class _SetField(argparse.Action):
    """Argparse action that overrides one field of a dataclass parameter."""

    def __call__(
        self,
        parser: argparse.ArgumentParser,
        namespace: argparse.Namespace,
        value: object,
        *_: str,
    ) -> None:
        setattr(
            namespace,
            self.dest,
            dataclasses.replace(getattr(namespace, self.dest), **{self.const: value}),
        )
