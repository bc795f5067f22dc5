"""Command-line interface: ``lapcast <job> --input <folder>``, plus job-specific options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from lapcast.errors import DuplicateKeyError, NothingToTrainError
from lapcast.jobs import find_jobs
from lapcast.operators.laps import SessionRequest
from lapcast.plans.requests import RaceRequest
from lapcast.plans.saved_models import ALL_MODELS
from lapcast.session import build_session
from lapcast.sources.sheets import import_sheets
from lapcast.streaming.runner import Schedule

# Maps each job parameter name to the CLI flags that set it.
_OPTIONS = {
    "output_dir": {
        "--output": {
            "dest": "output_dir",
            "required": True,
            "help": "folder for the job's tables",
        },
    },
    "race_ids": {
        "--races": {
            "dest": "race_ids",
            "type": int,
            "nargs": "+",
            "help": "run only these races",
        },
    },
    "race_requests": {
        "--requests": {
            "dest": "race_requests",
            "type": RaceRequest.parse,
            "nargs": "+",
            "required": True,
            "help": "each as race:recipe or race:recipe:rain threshold",
        },
    },
    "models_dir": {
        "--models": {
            "dest": "models_dir",
            "help": "save the fitted models to this folder",
        },
    },
    "model": {
        "--model": {
            "choices": ALL_MODELS,
            "metavar": "JOB",
            "help": "whose models to score with",
        },
    },
    "candidates": {
        "--candidates": {"nargs": "+", "help": "the features to choose from"},
    },
    "run_id": {
        "--run-id": {
            "help": "name of the run; give it again to resume a run that stopped"
        },
    },
    "n_waves": {
        "--waves": {
            "dest": "n_waves",
            "type": int,
            "help": "publish in this many resumable parts",
        },
    },
    "requests": {
        "--sessions": {
            "dest": "requests",
            "type": SessionRequest.parse,
            "nargs": "+",
            "help": "each as season:type:round or season:type:event",
        },
    },
    "strict": {
        "--strict": {
            "action": "store_true",
            "help": "fail if any race can't be trained",
        },
    },
    "schedule": {
        "--every": {
            "dest": "interval",
            "help": "keep running at this interval, e.g. '30 seconds'",
        },
        "--files-per-batch": {
            "type": int,
            "help": "take in at most this many files at a time",
        },
    },
}
# Recipe jobs forward these options to ``run_recipe``.
_OPTIONS["options"] = {
    **_OPTIONS["race_ids"],
    **_OPTIONS["models_dir"],
    "--rain-threshold": {
        "type": float,
        "help": "the chance of rain that makes a race wet",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, save_path, show_rows = (
        options.pop(name) for name in ("job", "input", "save", "show")
    )
    schedule_options = {
        name: options.pop(name)
        for name in options.keys() & {"interval", "files_per_batch"}
    }
    if schedule_options:
        options["schedule"] = Schedule(**schedule_options)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lapcast").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    try:
        result = job(spark, data_dir, **options)
    except (NothingToTrainError, DuplicateKeyError) as error:
        print(f"lapcast: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lapcast", description="Predict race orders with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted({**find_jobs(), "import_sheets": import_sheets}.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--master", help="where to run, e.g. 'local[8]'")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="or else print this many rows"
        )
        for parameter in inspect.signature(job).parameters:
            for flag, settings in _OPTIONS.get(parameter, {}).items():
                subparser.add_argument(flag, default=argparse.SUPPRESS, **settings)
    return parser
