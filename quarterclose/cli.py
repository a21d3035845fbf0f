"""Command-line interface: ``python -m quarterclose JOB --input DIR --output DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from quarterclose.catalog import JOBS
from quarterclose.jobs.operating.audit import InconsistentOperatorsError
from quarterclose.operators.frames import MissingColumnsError
from quarterclose.plans.calendar import ENRICHED_YEARS
from quarterclose.session import build_session
from quarterclose.sinks.output import Output

logger = logging.getLogger("quarterclose")


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    option_specs = {
        "run_date": {
            "type": date.fromisoformat,
            "help": "YYYY-MM-DD; today if omitted",
        },
        "previous_date": {
            "type": date.fromisoformat,
            "help": "YYYY-MM-DD; the end of the quarter before if omitted",
        },
        "instant": {
            "type": datetime.fromisoformat,
            "help": "YYYY-MM-DDTHH:MM:SS, in UTC unless a zone follows",
        },
        "run_dates": {
            "type": date.fromisoformat,
            "nargs": "+",
            "required": True,
            "help": "YYYY-MM-DD ...",
        },
        "years": {
            "type": int,
            "nargs": "+",
            "default": ENRICHED_YEARS,
            "help": "years to cover; default %(default)s",
        },
        "strict": {
            "action": "store_true",
            "help": "fail before writing anything if the audit has a finding",
        },
    }
    parser = argparse.ArgumentParser(
        prog="quarterclose", description="Run a job on a folder of data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument("--output", required=True, help="folder to write into")
        for parameter in sorted(
            option_specs.keys() & inspect.signature(job).parameters
        ):
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", **option_specs[parameter]
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the selected job. If it takes no ``out_dir``, write its result to ``<output>/<job>``."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("input")
    out_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"quarterclose {name}")
    job = jobs[name]
    try:
        if "out_dir" in inspect.signature(job).parameters:
            job(spark, data_dir, out_dir, **options)
        else:
            Output(spark, out_dir).table(name, job(spark, data_dir, **options))
    except (FileExistsError, InconsistentOperatorsError, MissingColumnsError) as error:
        logger.error("%s", error)
        return 1
    logger.info("%s finished; its output is in %s", name, out_dir)
    return 0
