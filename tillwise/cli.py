"""Run any of the library's jobs, or the live services, from the command line.

Arguments can also be read from a file, one per line, with ``@file``. That keeps passwords and dashboard keys
out of the process list.
"""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.recommend.factors import FactorModel
from tillwise.operators.recommend.serving import ServingTable
from tillwise.plans import (
    churn,
    exploration,
    features,
    ingest,
    lifetime,
    recommender,
    segments,
    streams,
    warehouse,
)
from tillwise.session import create_session
from tillwise.sources.folders import Folder
from tillwise.sources.streams import KafkaTopic, read_table_stream
from tillwise.sources.tables import read_table
from tillwise.streaming.live_services import LiveServices
from tillwise.streaming.receivers import HttpReceiver
from tillwise.streaming.recommendations import Retraining

log = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        exploration,
        features,
        segments,
        lifetime,
        warehouse,
        recommender,
        churn,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_OPTION_HELP = {
    "data_dir": "the folder of the shop's Parquet tables",
    "output_dir": "the folder for the job's tables, stream positions and reports",
    "model_dir": "the folder of a saved recommender, if it is not in the data folder",
    "csv_files": "read these CSV files (a path or pattern) in place of the stored table",
    "study_date": "the first day that the analysis does not see",
    "cutoff": "the first day of the period that decides about churn",
    "target": "the warehouse to append to, as a folder or a jdbc: URL",
    "connection": "properties of the SQL connection",
    "table_names": "the SQL database's names for tables that are called differently there",
    "count": "the length of the list",
    "bins": "the number of bins",
    "days": "the number of days to hold out",
    "parts": "the number of parts in which the stored stream is played back",
    "column_names": "the target table's names for columns that are called differently there",
    "split_date": "the first day that is held out",
    "search_dir": "the output folder of a grid search, whose winning rank, regularisation and alpha are taken over",
    "receiver": "the push address of the dashboard; without it, rows go to the output folder and are returned",
    "max_leaves": "the most leaves of the deep tree",
    "bootstrap_lots": "into how many lots a forest merges equal rows; 0 leaves them apart",
    "price_bands": "the prices at which the low, medium and high ranges begin",
    "settings": "how the recommender is trained",
    "grid": "the values to try",
    "weighting": "what events are worth",
    "score_weights": "how candidates are ranked",
    "valuation": "how lifetime value is fitted and forecast",
}
_MAPPINGS = ("connection", "table_names", "column_names")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    for name, default in options.pop("groups").items():
        options[name] = replace(default, **dict(options[name]))
    command = options.pop("command")
    spark = create_session(options.pop("master"))
    if command == "serve":
        return 1 if _run_services(spark, argparse.Namespace(**options)) else 0

    save_to = options.pop("save_to")
    if options.get("output_dir", True) is None:
        log.warning(
            "without --output-dir, the job's tables, models and reports are gone when it ends"
        )
    for name in _MAPPINGS:
        if options.get(name):
            options[name] = dict(entry.split("=", 1) for entry in options[name])
    result_df = JOBS[command](spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show()
    return 0


def _run_services(spark: SparkSession, options: argparse.Namespace) -> dict[str, str]:
    folder = Folder(spark, options.output_dir)
    serving_table = ServingTable(folder / "serving")
    retraining = None
    if options.retrain_every:
        settings = options.settings.tuned_by(spark, options.search_dir)
        retraining = Retraining(
            folder / "retraining",
            serving_table,
            options.retrain_every,
            settings,
            options.weighting,
        )
        retraining.seed(read_table(spark, options.data_dir, "shop_events"))
    else:
        serving_table.publish(
            FactorModel.load(spark, options.model_dir or options.data_dir)
        )

    def get_topic(name: str | None) -> KafkaTopic | None:
        return KafkaTopic(options.kafka_servers, name) if name else None

    source = get_topic(options.change_topic)
    changes_df = (
        source.stream(spark)
        if source
        else read_table_stream(spark, options.data_dir, "change_messages")
    )
    services = LiveServices(
        folder,
        serving_table,
        transaction_receiver=options.transaction_url,
        recommendation_receiver=options.recommendation_url,
        recommendation_topic=get_topic(options.recommendation_topic),
        product_user_receiver=options.product_user_url,
        retraining=retraining,
        price_bands=options.price_bands,
    )
    try:
        if options.interval:
            stop_event = _stop_request()
            services.start(changes_df, options.interval)
            services.watch(until=stop_event)
        else:
            services.catch_up(changes_df)
    finally:
        services.stop()
    return services.failures


def _stop_request() -> Event:
    """Return an event that is set when the process receives SIGINT or SIGTERM."""
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    serve = commands.add_parser(
        "serve",
        help="Run the star schema loader, live recommendations and dashboard feeds.",
    )
    for name in ("data_dir", "output_dir", "model_dir"):
        serve.add_argument(
            _to_flag(name), required=name != "model_dir", help=_OPTION_HELP[name]
        )
    serve.add_argument(
        "--interval",
        help='how often to look for input, like "5 seconds"; without it, catch up and end',
    )
    serve.add_argument(
        "--retrain-every",
        type=int,
        help="train a model, and a new one after this many batches",
    )
    serve.add_argument(
        "--kafka-servers", default="localhost:9092", help="the Kafka bootstrap servers"
    )
    serve.add_argument(
        "--change-topic",
        help="read changes from this topic in place of the stored table",
    )
    serve.add_argument(
        "--recommendation-topic",
        help="also send the recommendation messages to this topic",
    )
    for feed in ("transaction", "recommendation", "product-user"):
        serve.add_argument(
            f"--{feed}-url",
            type=HttpReceiver,
            help=f"the push address of the {feed} dashboard",
        )
    params = _get_job_parameters(
        streams.recommender_live_retraining
    ) | _get_job_parameters(streams.star_schema_stream)
    _add_options(
        serve,
        [
            params[name]
            for name in ("settings", "search_dir", "weighting", "price_bands")
        ],
    )

    for name, job in JOBS.items():
        subparser = commands.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder, not just its first rows",
        )
        _add_options(subparser, list(_get_job_parameters(job).values())[1:])
    return parser


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job).parameters)


def _add_options(
    parser: argparse.ArgumentParser, params: Sequence[inspect.Parameter]
) -> None:
    """Add one flag per parameter. Dataclass parameters take field overrides, as in ``--settings alpha=1 seed=7``."""
    parser.set_defaults(
        groups={
            param.name: param.default for param in params if is_dataclass(param.default)
        }
    )
    for param in params:
        flag, help_text, default = (
            _to_flag(param.name),
            _OPTION_HELP[param.name],
            param.default,
        )
        if param.name in _MAPPINGS:
            parser.add_argument(flag, nargs="+", metavar="NAME=VALUE", help=help_text)
        elif is_dataclass(default):
            default_text = " ".join(
                f"{name}={value}".replace(" ", "")
                for name, value in asdict(default).items()
            )
            converter = partial(_group_entry, default)
            help_text = f"{help_text} (default: {default_text})"
            parser.add_argument(
                flag,
                nargs="+",
                type=converter,
                default=[],
                metavar="NAME=VALUE",
                help=help_text,
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                nargs=len(default),
                type=float,
                default=default,
                help=f"{help_text} {default}",
            )
        elif param.annotation in (int, date):
            converter = int if param.annotation is int else date.fromisoformat
            parser.add_argument(
                flag,
                type=converter,
                default=default,
                help=f"{help_text} (default: %(default)s)",
            )
        else:
            converter = HttpReceiver if param.name == "receiver" else str
            parser.add_argument(
                flag, type=converter, required=default is param.empty, help=help_text
            )


def _group_entry(defaults: object, entry: str) -> tuple[str, object]:
    """Parse ``name=value``, casting to the type of the setting's default. Tuple values are comma-separated."""
    name, _, text = entry.partition("=")
    try:
        default = asdict(defaults)[name]
        if isinstance(default, tuple):
            return name, tuple(map(type(default[0]), text.strip("()").split(",")))
        return name, (
            {"true": True, "false": False}[text.lower()]
            if isinstance(default, bool)
            else type(default)(text)
        )
    except (KeyError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{entry} is no valid setting of {', '.join(asdict(defaults))}"
        ) from error


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
