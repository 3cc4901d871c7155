"""Command-line interface for running jobs, maintaining stored tables and importing contracts.

A job's options are derived from its function signature: settings fields and keyword arguments.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from eventweir.jobs import Job, get_all_jobs
from eventweir.operators.maintenance import (
    TARGET_FILE_BYTES,
    compact,
    expire_partitions,
    export_to_catalog,
    find_unreferenced_paths,
)
from eventweir.session import build_session
from eventweir.sources.archives import StoredSilver
from eventweir.sources.scratch import scratch_scope
from eventweir.sources.tables import Table
from eventweir.validation.json_schema import contract_fields

logger = logging.getLogger("eventweir")


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command. Return exit code 1 for invalid settings or a failed run."""
    arguments = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    try:
        with scratch_scope():
            arguments.run(arguments)
    except Exception:
        logger.exception("%s failed", arguments.command)
        return 1
    return 0


def build_jobs_parser(
    program: str, description: str, jobs: Iterable[Job]
) -> argparse.ArgumentParser:
    """Build a parser for `main` that exposes only the given jobs, each a function of (spark, data_dir, ...)."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)
    for function in jobs:
        _add_job_arguments(
            _add_command(commands, function.__name__, function), function
        )
    return parser


def _add_command(commands, name: str, function: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    return commands.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventweir", description="An event lakehouse on PySpark."
    )
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)
    add_command = partial(_add_command, commands)

    for name, function in get_all_jobs().items():
        _add_job_arguments(command := add_command(name, function), function)
        if ".plans." in function.__module__ and ".upkeep." not in function.__module__:
            command.add_argument(
                "--from-silver",
                metavar="WAREHOUSE",
                help="read stored silver, not the archives",
            )

    def add_table_command(name: str, function) -> argparse.ArgumentParser:
        command = add_command(name, function)
        command.add_argument("table", help="folder of the table")
        command.set_defaults(run=function)
        return command

    command = add_table_command("compact-table", _compact_table)
    command.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)
    command = add_table_command("expire-table", _expire_table)
    command.add_argument("--through", type=datetime.date.fromisoformat, required=True)
    command = add_table_command("unused-folders", _print_unused_folders)
    command.add_argument("--keep-versions", type=int, default=100)
    command = add_table_command("export-table", _export_table)
    command.add_argument("--name", required=True, help="name in Spark's catalog")
    command.add_argument(
        "--format", default="parquet", help="for example iceberg, if installed"
    )

    command = add_command("import-contracts", _import_contracts)
    command.add_argument("data_dir", help="folder that gets the table contract_fields")
    command.add_argument(
        "schemas", nargs="+", metavar="TOPIC=FILE", help="a JSON Schema per topic"
    )
    command.set_defaults(run=_import_contracts)
    return parser


def _get_optional_parameters(function: Job) -> dict[str, Any]:
    """Return the default values of all parameters after `spark` and `data_dir`."""
    parameters = list(inspect.signature(function).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_job_arguments(command: argparse.ArgumentParser, function: Job) -> None:
    command.add_argument("data_dir", help="folder of the input tables")
    command.add_argument("--output", help="new folder for the result as Parquet")
    command.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    for name, default in _get_optional_parameters(function).items():
        if dataclasses.is_dataclass(default):
            for field in dataclasses.fields(default):
                _add_option(command, field.name, field.default, field.metadata["help"])
        else:
            _add_option(command, name, default, "")
    command.set_defaults(run=partial(_run_job, function))


def _add_option(
    command: argparse.ArgumentParser, name: str, default: Any, help_text: str
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is None:
        command.add_argument(flag, type=json.loads, metavar="JSON", help=help_text)
        return
    if default != "" and "\n" not in str(default):
        help_text = f"{help_text} (default: {default})".strip()
    if isinstance(default, bool):
        action = argparse.BooleanOptionalAction
        command.add_argument(flag, action=action, default=default, help=help_text)
    else:
        command.add_argument(flag, type=type(default), default=default, help=help_text)


def _run_job(function: Job, arguments: argparse.Namespace) -> None:
    options = {}
    for name, default in _get_optional_parameters(function).items():
        if dataclasses.is_dataclass(default):
            overrides = {
                f.name: getattr(arguments, f.name) for f in dataclasses.fields(default)
            }
            options[name] = dataclasses.replace(default, **overrides)
        else:
            options[name] = getattr(arguments, name)
    warehouse_dir = getattr(arguments, "from_silver", None)
    result = function(
        _get_or_create_session(),
        (
            StoredSilver(arguments.data_dir, warehouse_dir)
            if warehouse_dir
            else arguments.data_dir
        ),
        **options,
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    elif arguments.show:
        result.show(arguments.show, truncate=60)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_table(arguments: argparse.Namespace) -> Table:
    table = Table(_get_or_create_session(), arguments.table)
    if not table.exists:
        raise FileNotFoundError(f"there is no table at {arguments.table}")
    return table


def _compact_table(arguments: argparse.Namespace) -> None:
    """Compact the small files of a stored table."""
    compact(_load_table(arguments), arguments.target_file_bytes)


def _expire_table(arguments: argparse.Namespace) -> None:
    """Drop a stored table's partitions up to and including the given date."""
    expire_partitions(_load_table(arguments), arguments.through)


def _print_unused_folders(arguments: argparse.Namespace) -> None:
    """List paths no longer needed by a table's recent versions or its downstream tables."""
    for path in find_unreferenced_paths(
        _load_table(arguments), arguments.keep_versions
    ):
        print(path)


def _export_table(arguments: argparse.Namespace) -> None:
    """Copy a stored table into Spark's catalog, for other SQL engines to read."""
    export_to_catalog(_load_table(arguments), arguments.name, arguments.format)


def _import_contracts(arguments: argparse.Namespace) -> None:
    """Write the contract_fields table from JSON Schema files."""
    schema_paths = dict(pair.split("=", 1) for pair in arguments.schemas)
    schemas = {
        topic: json.loads(Path(path).read_text("utf-8"))
        for topic, path in schema_paths.items()
    }
    fields = contract_fields(_get_or_create_session(), schemas)
    fields.write.parquet(f"{arguments.data_dir}/contract_fields.parquet")
