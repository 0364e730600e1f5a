"""Run a corpus job on the tables of a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from tillwise.llm import queries
from tillwise.session import create_session

_OPTION_HELP = {
    "data_dir": "the folder of the corpus's Parquet tables",
    "tokenizer_dir": "the folder of the tokenizer files (default: the environment variable TOKENIZER_DIR)",
    "output_dir": "the folder for the archives; without it, they are gone when the job ends",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(_build_parser().parse_args(arguments))
    job, master, save_to = (options.pop(name) for name in ("job", "master", "save_to"))
    result_df = job(create_session(master), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        subparser = commands.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder, not just its first rows",
        )
        for name in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                required=name == "data_dir",
                help=_OPTION_HELP[name],
            )
    return parser


if __name__ == "__main__":
    main()
