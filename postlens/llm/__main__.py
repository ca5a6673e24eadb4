"""Run a built-in corpus job on a directory of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from postlens.llm import queries
from postlens.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m postlens.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = commands.add_parser(name, help=job.__doc__)
            subparser.set_defaults(job=job)
            subparser.add_argument("data_dir")
            for option in list(inspect.signature(job).parameters)[2:]:
                subparser.add_argument(f"--{option.replace('_', '-')}")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job, master, output_path = (options.pop(key) for key in ("job", "master", "save"))
    result = job(build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=120)


if __name__ == "__main__":
    main()
