"""Run one job from the command line; its options are the job function's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from domigrid.jobs import find_jobs
from domigrid.runtime import start_session


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        elif parameter.annotation is bool:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option, type=arg_type, default=parameter.default, help="[%(default)s]"
            )
    subparser.add_argument(
        "--result", help="a new folder for the result as Parquet; else it is shown"
    )


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = argparse.ArgumentParser(prog="domigrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("domigrid").setLevel(logging.INFO)
    result = jobs[name](start_session(name), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
