"""Command-line interface with one subcommand per job, plus one to run predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coppice.functions.draws import DEFAULT_SEED
from coppice.jobs import deployment, ingest, serving, training, tuning
from coppice.operators.tracking import DEPLOYED_RUN_NAME
from coppice.plans.catalog import QUERIES
from coppice.search.sampled import AdaptiveSearch, RandomSearch
from coppice.search.space import TRIAL_BUDGET
from coppice.session import start_session
from coppice.sources.inbox import read_inbox
from coppice.sources.models import read_saved_trees
from coppice.sources.production import Production
from coppice.sources.registry import Registry
from coppice.sources.tables import read_tables, write_table
from coppice.streaming.scoring import score_messages
from coppice.trees.model import Model

_ENCODINGS = {
    "onehot": training.train_on_flags,
    "categorical": training.train_on_categories,
}
_STRATEGIES = {"adaptive": AdaptiveSearch, "random": RandomSearch}

_PATH_HELP = {
    "data": "folder of the input tables, each named <table>.parquet",
    "deliveries": "header-less CSV files, a folder of them, or a .parquet table of their lines",
    "messages": "Parquet file or folder of new parcels",
    "inbox": "folder in which Parquet files of new parcels arrive",
    "tracker": "folder of logged runs and their models, such as the output of search",
    "registry": "folder of the model registry",
    "production": "the production folder of a registry or of a search",
    "output": "folder for the job's tables",
}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    query = QUERIES[args.name]
    if not args.output:
        return query(spark, args.data)
    output_kwargs = (
        {"output": f"{args.output}/{args.name}"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return write_table(query(spark, args.data, **output_kwargs), args.output, args.name)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw input files into a typed table and quarantine malformed lines."""
    return ingest.load_deliveries(spark, args.deliveries, args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a tree on raw input files with grid search and evaluate it on the test set."""
    return _ENCODINGS[args.encoding](spark, args.deliveries, args.output, args.seed)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a hyperparameter search, then refit, evaluate, log and publish the best model."""
    return tuning.search_and_publish(
        spark,
        args.deliveries,
        args.output,
        args.budget,
        args.publish,
        _STRATEGIES[args.strategy],
        args.seed,
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register all logged models that are not yet in the registry."""
    registry = Registry(spark, args.registry)
    registry.register_runs(*read_tables(spark, args.tracker, "runs", "tree_nodes"))
    return registry.versions()


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Promote the latest version of one model, or of all models, to production."""
    registry = Registry(spark, args.registry)
    registry.promote_newest(args.model)
    return registry.versions()


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy each model's production version to the registry's production directory."""
    registry = Registry(spark, args.registry)
    return deployment.publish_models(
        registry.versions(), read_saved_trees(spark, args.tracker), registry.production
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score new parcels with the models published in a production directory."""
    if Production(spark, args.production).in_service().isEmpty():
        raise SystemExit(f"No model has been published in {args.production}.")
    return serving.serve(
        spark, args.production, args.messages, args.output, args.stream, args.model
    )


def _require_model(spark: SparkSession, args: argparse.Namespace) -> Model:
    model = deployment.load_deployed_model(spark, args.tracker, args.run_name)
    if model.run_id is None:
        raise SystemExit(
            f"{args.tracker} has no run named {args.run_name!r} that saved a model."
        )
    return model


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a batch of new parcels with a tracker's latest model and explain each prediction."""
    return deployment.score_and_explain(
        _require_model(spark, args), args.messages, args.output
    )


def _score_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score each parcel received since the last run exactly once, using a tracker's latest model."""
    return score_messages(
        _require_model(spark, args),
        read_inbox(spark, args.inbox, "parcel_feed"),
        args.output,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coppice", description="Decision trees for land cover on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        return subparser

    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="a name from the list command"
    )
    query.add_argument(
        "--output",
        help="folder for the result, <name>.parquet, and other tables, in <name>",
    )
    add_command("load", _load, "deliveries", "output")
    train = add_command("train", _train, "deliveries", "output")
    train.add_argument(
        "--encoding",
        choices=_ENCODINGS,
        default="onehot",
        help="how the tree sees the flag groups",
    )
    search = add_command("search", _search, "deliveries", "output")
    search.add_argument(
        "--budget", type=int, default=TRIAL_BUDGET, help="number of trials"
    )
    search.add_argument(
        "--strategy",
        choices=_STRATEGIES,
        default="adaptive",
        help="how trials are proposed",
    )
    search.add_argument(
        "--no-publish",
        dest="publish",
        action="store_false",
        help="leave production as it is",
    )
    for subparser in (train, search):
        subparser.add_argument(
            "--seed",
            type=int,
            default=DEFAULT_SEED,
            help="seed of all splits and draws",
        )
    add_command("register", _register, "tracker", "registry")
    add_command("promote", _promote, "registry").add_argument(
        "--model", help="the only model to promote"
    )
    add_command("publish", _publish, "tracker", "registry")
    serve = add_command("serve", _serve, "production", "messages", "output")
    serve.add_argument(
        "--stream",
        action="store_true",
        help="score only what has arrived since the last start",
    )
    serve.add_argument(
        "--model", help="the model for all messages, whichever they ask for"
    )
    score = add_command("score", _score, "tracker", "messages", "output")
    score_stream = add_command(
        "score-stream", _score_stream, "tracker", "inbox", "output"
    )
    for subparser in (score, score_stream):
        subparser.add_argument(
            "--run-name", default=DEPLOYED_RUN_NAME, help="name of the run to deploy"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    args.run(start_session(f"coppice {args.command}"), args).show(
        args.show, truncate=60
    )
