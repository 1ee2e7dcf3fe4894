"""Estimate price elasticities and evaluate price changes. Each job is a separate subcommand."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from pricelever.plans import (
    diagnostics,
    fitting,
    maintenance,
    modelling,
    preparation,
    pricing,
    reporting,
    scoring,
)
from pricelever.session import build_session
from pricelever.settings import Columns, Settings
from pricelever.sources.extracts import DamagedExtractError
from pricelever.sources.release import UnusableReleaseError
from pricelever.streaming import jobs as streams
from pricelever.workspace import materialize

log = logging.getLogger(__name__)

_COMMAND_MODULES = (
    fitting,
    preparation,
    reporting,
    scoring,
    pricing,
    diagnostics,
    modelling,
    maintenance,
    streams,
)
# Parameters of these dataclass types expand to one CLI option per field, with the given suffix.
_OPTION_GROUPS = {Settings: "", Columns: "_column"}


def discover_commands() -> dict[str, Callable]:
    """Return the public functions of the job modules whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in _COMMAND_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    option_type = next(iter(typing.get_args(annotation)), annotation)
    flag = "--" + name.replace("_", "-")
    required = default is inspect.Parameter.empty
    if option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    parser.add_argument(
        flag,
        type=date.fromisoformat if option_type is date else option_type,
        required=required,
        default=None if required else default,
        help=None if required or default is None else "default: %(default)s",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricelever", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        signature = inspect.signature(function)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        command.description = description
        if signature.return_annotation is DataFrame:
            command.add_argument(
                "--result-dir",
                help="a new folder for the result as Parquet; else it is shown",
            )
        for parameter in list(signature.parameters.values())[1:]:
            if parameter.annotation in _OPTION_GROUPS:
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(
                        command,
                        field.name + _OPTION_GROUPS[parameter.annotation],
                        field.type,
                        field.default,
                    )
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if a release fails validation, or 2 if the release or CSV input cannot be read."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricelever").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    job = discover_commands()[options.pop("command")]
    result_dir = options.pop("result_dir", None)
    for name, parameter in inspect.signature(job).parameters.items():
        if (group := parameter.annotation) in _OPTION_GROUPS:
            values = [
                options.pop(field.name + _OPTION_GROUPS[group])
                for field in dataclasses.fields(group)
            ]
            options[name] = group(*values)
    try:
        result = job(build_session(), **options)
    except (
        FileNotFoundError,
        DamagedExtractError,
        fitting.RejectedInputError,
        UnusableReleaseError,
    ) as error:
        log.error("%s", error)
        return 2

    if not isinstance(result, DataFrame):
        return 0
    is_validation = job is fitting.validate_release
    if is_validation:
        result = materialize(result)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=60)
    return 1 if is_validation and not result.filter("NOT passed").isEmpty() else 0
