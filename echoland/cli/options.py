"""Argument parser for the CLI subcommands and their options."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable

from echoland.cli import commands
from echoland.operators.manifests import check_share
from echoland.plans import get_all_queries
from echoland.training.sweeps import SWEEP_PERCENTS

CommandFactory = Callable[[str, commands.Command], ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "echoland", description="Land-cover analytics for LiDAR point clouds."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(name: str, handler: commands.Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, is_measured=False)
        _add_common_options(subparser)
        return subparser

    _add_query_commands(add_command)
    _add_training_commands(add_command)
    _add_tile_commands(add_command)
    _add_record_commands(add_command)
    return parser


def _add_common_options(parser: ArgumentParser) -> None:
    result = parser.add_argument_group("result")
    result.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="rows to print"
    )
    result.add_argument(
        "--save", metavar="FOLDER", help="also store the whole result as Parquet"
    )
    result.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    session = parser.add_argument_group("Spark session")
    session.add_argument(
        "--master", help="such as yarn; local runs executors times cores threads"
    )
    session.add_argument("--executors", "--num-executors", type=int)
    session.add_argument(
        "--cores", "--num-cores-per-executor", type=int, help="per executor"
    )
    session.add_argument("--executor-memory", metavar="SIZE")
    session.add_argument("--driver-memory", metavar="SIZE")
    session.add_argument(
        "--scratch", metavar="FOLDER", help="shared folder for working tables"
    )
    session.add_argument(
        "--event-logs", metavar="FOLDER", help="by default in a run's records"
    )
    session.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def _add_query_commands(add_command: CommandFactory) -> None:
    add_command("list", commands.list_queries)
    query = add_command("query", commands.query)
    query.add_argument(
        "query", choices=get_all_queries(), metavar="QUERY", help="see the list command"
    )
    query.add_argument("tables", help="folder of the landed tables")
    query.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, such as size=2.5 or output=FOLDER",
    )


def _add_training_commands(add_command: CommandFactory) -> None:
    train = add_command("train", commands.train)
    sweep = add_command("sweep", commands.sweep)
    benchmark = add_command("benchmark", commands.benchmark)
    for parser in (train, sweep, benchmark):
        parser.set_defaults(is_measured=True)
        source = parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--tiles", metavar="FOLDER", help="holds train/, val/ and test/"
        )
        source.add_argument(
            "--tables", metavar="FOLDER", help="holds the landed tables"
        )
        parser.add_argument(
            "--manifests",
            metavar="FOLDER",
            help="holds <split>_files.txt, if --tiles does not",
        )
        parser.add_argument(
            "--skip-unreadable", action="store_true", help="pass over bad tiles"
        )
        parser.add_argument(
            "--records", required=True, metavar="FOLDER", help="for the run logs"
        )

    train.add_argument(
        "--sampling",
        type=_parse_fraction,
        metavar="SHARE",
        help="of each split's files",
    )
    train.add_argument(
        "--deep", action="store_true", help="depth 10, and no validation set"
    )
    train.add_argument(
        "--strict", action="store_true", help="fail on points that are unusable"
    )
    train.add_argument("--model", metavar="FOLDER", help="save the model here")
    sweep.add_argument("--percents", type=int, nargs="+", default=SWEEP_PERCENTS)
    benchmark.add_argument("--shares", type=_parse_fraction, nargs="+", required=True)
    benchmark.add_argument(
        "--sizes",
        type=_size,
        nargs="+",
        required=True,
        help="executors by cores, such as 8x5 16x3",
    )

    predict = add_command("predict", commands.predict)
    predict.add_argument("model", help="folder of a saved model")
    predict.add_argument("tiles", nargs="+", help="files, folders or patterns")


def _add_tile_commands(add_command: CommandFactory) -> None:
    inspect = add_command("inspect", commands.inspect)
    inspect.add_argument("tiles", nargs="+", help="files, folders or patterns")
    inspect.add_argument(
        "--sql", help="a statement to run on the view input_table instead"
    )
    add_command("nulls", commands.nulls).add_argument(
        "tiles", nargs="+", help="files or folders"
    )
    add_command("check-file", commands.check_file).add_argument("file")

    audit = add_command("audit", commands.audit)
    audit.add_argument("store", help="a bucket or folder")
    audit.add_argument(
        "--prefix", default="", help="only paths in the store that begin with it"
    )
    prepare = add_command("prepare", commands.prepare)
    prepare.add_argument("folder", help="of all-text tiles")
    for parser in (audit, prepare):
        parser.add_argument("--reports", default="echoland-reports", metavar="FOLDER")

    ingest = add_command("ingest", commands.ingest)
    ingest.add_argument(
        "--typed", nargs="+", required=True, help="files, folders or patterns"
    )
    ingest.add_argument(
        "--text", required=True, metavar="FOLDER", help="of all-text tiles"
    )
    retile = add_command("retile", commands.retile)
    retile.add_argument("tiles", help="a folder with typed tiles at any depth")
    for parser in (ingest, retile):
        parser.add_argument("--output", required=True, metavar="FOLDER")


def _add_record_commands(add_command: CommandFactory) -> None:
    word_count = add_command("word-count", commands.word_count)
    word_count.add_argument("corpus", help="a text file, folder or pattern")
    word_count.add_argument("stop_words", help="a text file with one word per line")

    results = add_command("results", commands.results)
    results.add_argument("records", help="folder with .log and .csv files at any depth")
    stage_totals = add_command("stage-totals", commands.stage_totals)
    stage_totals.add_argument(
        "logs", nargs="+", help="Spark event log files or folders"
    )
    for parser in (word_count, results, stage_totals):
        parser.add_argument("--output", required=True, metavar="FOLDER")

    analyse = add_command("analyse", commands.analyse)
    analyse.add_argument("results", help="the output folder of the results command")
    analyse.add_argument("analysis", choices=commands.ANALYSES)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_fraction(text: str) -> float:
    try:
        check_share(float(text))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
    return float(text)


def _size(text: str) -> tuple[int, int]:
    executors, _, cores = text.partition("x")
    if not (executors.isdecimal() and cores.isdecimal()):
        raise ArgumentTypeError(
            f"expected executors by cores, such as 8x5, not {text!r}"
        )
    return int(executors), int(cores)
