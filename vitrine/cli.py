"""Command-line interface to serve decisions, train a model, or run a job over stored tables."""

import argparse
import inspect
import os
from collections.abc import Sequence

from vitrine.operators.decisions import MISSING_INPUT_POLICIES
from vitrine.operators.examples import NUM_FOLDS
from vitrine.plans.catalog import JOBS
from vitrine.schemas import DEMOGRAPHIC, HISTORY, PREDICTION, TOPIC_NAMES
from vitrine.session import start_session
from vitrine.sources.tables import save_table
from vitrine.sources.topics import BATCH_BYTES, JsonFolder, KafkaTopic, LogFolder
from vitrine.streaming.replay import run_until_caught_up
from vitrine.streaming.serving import DeploymentConfig, serve
from vitrine.training import tuning
from vitrine.training.from_files import train_from_files


def build_deployment(options: argparse.Namespace) -> DeploymentConfig:
    """Build the serving job config. Without brokers, the three topics are treated as folders."""
    inputs = (options.demographics, options.histories)
    if options.brokers:
        groups = (options.demographics_group, options.histories_group)
        sources = (
            KafkaTopic(options.brokers, *topic_args)
            for topic_args in zip(inputs, groups)
        )
        topics = [*sources, KafkaTopic(options.brokers, options.decisions)]
    else:
        sources = (
            LogFolder(path, options.from_latest, options.batch_bytes) for path in inputs
        )
        topics = [*sources, JsonFolder(options.decisions)]
    return DeploymentConfig(
        *topics,
        options.model,
        options.token,
        options.work_dir,
        options.on_absent,
        options.strict,
    )


def _serve(options: argparse.Namespace) -> None:
    job = serve(start_session("serve"), build_deployment(options))
    if options.once:
        run_until_caught_up(job)
    else:
        job.trigger(processingTime=options.interval).start().awaitTermination()


def _train(options: argparse.Namespace) -> None:
    spark = start_session("train")
    grid = tuning.make_grid(
        options.trees, options.depths, options.rates, max_bins=options.max_bins
    )
    search_args = (grid, options.folds, options.seed)
    train_from_files(
        spark, options.csv_dir, options.model_dir, *search_args, options.fractional
    )
    spark.read.parquet(f"{options.model_dir}/report").show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    args = {
        "output_dir": options.output_dir,
        "model_name": options.model,
        "token": options.token,
    }
    job_params = inspect.signature(job).parameters
    settings = {name: value for name, value in args.items() if value is not None}
    if unsupported := sorted(settings.keys() - job_params.keys() - {"output_dir"}):
        raise SystemExit(f"{options.job} takes no {' and no '.join(unsupported)}")
    job_kwargs = {name: value for name, value in settings.items() if name in job_params}
    result = job(start_session(options.job), options.data_dir, **job_kwargs)
    save_table(result, f"{options.output_dir}/result").show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28} {job.__doc__.splitlines()[0]}")


def _add_serve_options(parser: argparse.ArgumentParser) -> None:
    def add_option(
        flag: str, env_var: str, text: str, default: str | None = None, **kwargs
    ) -> None:
        value = os.environ.get(env_var, default)
        parser.add_argument(
            flag, default=value, help=f"{text} (or ${env_var})", **kwargs
        )

    parser.add_argument(
        "work_dir", help="shared folder for checkpoint, quarantine and decisions"
    )
    add_option(
        "--model", "PMML_PATH", "the model file", required="PMML_PATH" not in os.environ
    )
    add_option("--token", "TOKEN", "the experiment's token, sent with each decision")
    add_option(
        "--brokers", "BROKERS", "Kafka servers; without them the topics are folders"
    )
    add_option(
        "--demographics",
        "DEMO_TOPIC",
        "the first input topic",
        TOPIC_NAMES[DEMOGRAPHIC],
    )
    add_option(
        "--histories", "HIST_TOPIC", "the second input topic", TOPIC_NAMES[HISTORY]
    )
    add_option("--decisions", "OUT_TOPIC", "the output topic", TOPIC_NAMES[PREDICTION])
    parser.add_argument(
        "--demographics-group", help="the consumer group of the first topic"
    )
    parser.add_argument(
        "--histories-group", help="the consumer group of the second topic"
    )
    parser.add_argument(
        "--on-absent",
        choices=MISSING_INPUT_POLICIES,
        default="missing",
        help="what an absent input is",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on an invalid message"
    )
    parser.add_argument(
        "--from-latest", action="store_true", help="skip the folders' backlog"
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="what a micro-batch takes of a folder",
    )
    parser.add_argument(
        "--interval", default="5 seconds", help="time between micro-batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="catch up with the topics and stop"
    )


def _add_train_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("csv_dir", help="holds X_train, X_test, y_train and y_test")
    parser.add_argument("model_dir", help="receives model.pmml and the report")
    grid = parser.add_argument_group("the grid, of which every combination is tried")
    grid.add_argument("--trees", type=int, nargs="+", default=tuning.TREES)
    grid.add_argument("--depths", type=int, nargs="+", default=tuning.DEPTHS)
    grid.add_argument("--rates", type=float, nargs="+", default=tuning.RATES)
    parser.add_argument(
        "--folds", type=int, default=NUM_FOLDS, help="of the cross-validation"
    )
    parser.add_argument("--seed", type=int, help="for sampling rows and features")
    parser.add_argument(
        "--fractional", action="store_true", help="accept decimal features"
    )
    parser.add_argument(
        "--max-bins", type=int, help="split at this many quantiles at most"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="vitrine")
    commands = parser.add_subparsers(required=True, metavar="command")

    serve_cmd = commands.add_parser(
        "serve", help="pair, score and publish between three topics"
    )
    _add_serve_options(serve_cmd)
    serve_cmd.set_defaults(action=_serve)

    train_cmd = commands.add_parser("train", help="tune, evaluate and export a model")
    _add_train_options(train_cmd)
    train_cmd.set_defaults(action=_train)

    run_cmd = commands.add_parser("run", help="run a job over a folder of tables")
    run_cmd.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'vitrine jobs'"
    )
    run_cmd.add_argument("data_dir", help="holds the Parquet tables")
    run_cmd.add_argument(
        "output_dir", help="receives the table 'result' and what the job stores"
    )
    run_cmd.add_argument("--model", help="another model than the job's default")
    run_cmd.add_argument("--token", help="another token than the job's default")
    run_cmd.set_defaults(action=_run)

    commands.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    options.action(options)
