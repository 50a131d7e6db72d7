"""Run any job from the command line: ``python -m oddsmith JOB DATA_DIR [options]``."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Mapping, Sequence

from oddsmith.jobs import all_jobs
from oddsmith.operators.splitting import Split
from oddsmith.session import build_session

_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    float | None: float,
    datetime.date: datetime.date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    Split: Split.parse,
    Sequence[Split]: lambda text: [Split.parse(part) for part in text.split(",")],
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="oddsmith", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job).replace(":func:", "").replace("`", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is bool:
                subparser.add_argument(
                    flag,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            else:
                converter = _PARSERS.get(parameter.annotation, str)
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, output_path = (options.pop(name) for name in ("job", "master", "save"))
    result_df = job(build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
