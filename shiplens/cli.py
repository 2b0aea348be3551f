"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from shiplens.jobs import JOBS
from shiplens.quality.checks import DataQualityError
from shiplens.session import build_session
from shiplens.sources.csv_feeds import read_manifest
from shiplens.sources.tables import MissingTableError
from shiplens.streaming.runtime import Pace

log = logging.getLogger(__name__)

_FOLDER_HELP = {
    "source": "the folder with the input",
    "target": "the folder for the job's tables",
}
_OPTION_TYPES = {int: int, float: float, str: str}
_OPTION_TYPES |= dict.fromkeys([date, date | None], date.fromisoformat)
_MANIFEST_HELP = (
    'a JSON list of {"file_name": ..., "table": ..., "splittable": true or false}'
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if an input is missing or a blocking check fails."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    master = options.pop("master")
    output = options.pop("output")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shiplens").setLevel(logging.INFO)
    try:
        result = job(build_session(f"shiplens {job.__name__}", master), **options)
    except (DataQualityError, MissingTableError) as error:
        log.error(error)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shiplens", description="Order fulfilment analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--master", help="where Spark runs, unless spark-submit has said so"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of a preview"
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        default = parameter.default
        if annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif annotation is Pace:
            parser.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
            parser.add_argument(
                "--interval", help='keep running, with a batch every "5 minutes"'
            )
        elif name == "feeds":
            parser.add_argument(
                "--manifest",
                dest=name,
                type=read_manifest,
                default=default,
                help=_MANIFEST_HELP,
            )
        elif name in _FOLDER_HELP:
            parser.add_argument(
                flag, required=default is parameter.empty, help=_FOLDER_HELP[name]
            )
        elif converter := _OPTION_TYPES.get(annotation):
            parser.add_argument(
                flag, type=converter, default=default, help=f"default: {default}"
            )
