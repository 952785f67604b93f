"""The command line: ``python -m courtbook <job> --source-dir ...``.

A job's options are the parameters of its function, and its help is the function's docstring.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from courtbook.plans.catalog import JOBS_BY_TOPIC
from courtbook.runtime.session import build_session
from courtbook.sources.csv_files import WRITE_OPTIONS

JobsByTopic = Mapping[str, Sequence[Callable[..., DataFrame]]]


def main(
    argv: Sequence[str] | None = None, topics: JobsByTopic = JOBS_BY_TOPIC
) -> None:
    options = vars(_build_parser(topics).parse_args(argv))
    job = options.pop("job")
    output = {
        name: options.pop(name)
        for name in ("output_dir", "output_table", "format", "show")
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courtbook").setLevel(logging.INFO)
    _write_output(job(build_session(), **options), argparse.Namespace(**output))


def _write_output(result: DataFrame, output: argparse.Namespace) -> None:
    writer = result.write.format(output.format)
    if output.format == "csv":
        writer = writer.options(**WRITE_OPTIONS)
    if output.output_dir:
        writer.save(output.output_dir)
    elif output.output_table:
        writer.saveAsTable(output.output_table)
    else:
        result.show(output.show, truncate=40)


def _build_parser(topics: JobsByTopic) -> argparse.ArgumentParser:
    layout = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="courtbook", epilog=_format_job_list(topics), **layout
    )
    commands = parser.add_subparsers(metavar="JOB", required=True, help="see below")
    for job in chain(*topics.values()):
        command = commands.add_parser(
            job.__name__, description=inspect.getdoc(job), **layout
        )
        command.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(command, parameter)
        _add_output_options(command)
    return parser


def _add_output_options(command: argparse.ArgumentParser) -> None:
    target = command.add_mutually_exclusive_group()
    target.add_argument("--output-dir", help="write the result to this new folder")
    target.add_argument(
        "--output-table", help="write the result to this new catalog table"
    )
    target.add_argument("--show", type=int, default=30, help="rows to print instead")
    command.add_argument(
        "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
    )


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    kind = parameter.annotation
    if isinstance(kind, UnionType):
        kind = get_args(kind)[0]
    if kind is bool:
        command.add_argument(flag, action="store_true")
        return
    parse = kind if kind in (str, int, float) else json.loads
    if parameter.default is parameter.empty:
        command.add_argument(flag, type=parse, required=True)
    else:
        hint = (
            None
            if parameter.default is None
            else f"default: {json.dumps(parameter.default)}"
        )
        command.add_argument(flag, type=parse, default=parameter.default, help=hint)


def _format_job_list(topics: JobsByTopic) -> str:
    def summary(job: Callable[..., DataFrame]) -> str:
        return f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"

    return "\n\n".join(
        "\n".join([f"{topic}:", *map(summary, jobs)]) for topic, jobs in topics.items()
    )
