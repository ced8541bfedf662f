"""Turn brands' shop location files into a public and a sensitive dataset, and report on them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from placeloom.errors import PlaceloomError
from placeloom.functions.brands import select_brands
from placeloom.plans import compaction, erasure, etl, incremental, replay
from placeloom.queries import all_queries
from placeloom.runtime.session import build_session
from placeloom.settings import BRANDS
from placeloom.sinks.store import PlaceStore
from placeloom.sources.folder import with_line_id, read_lines, stream_lines
from placeloom.sources.mixed import classify_files
from placeloom.sources.tables import SCHEMAS
from placeloom.streaming.lines import ContinuousEtl

logger = logging.getLogger("placeloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Results go to stdout, the log to stderr."""
    args = _build_parser().parse_args(argv)
    to_file = [logging.FileHandler(args.log_file)] if args.log_file else []
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
        handlers=[logging.StreamHandler(), *to_file],
    )
    logger.setLevel(args.log_level)
    try:
        args.command(args)
    except PlaceloomError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Replace the selected brands in both datasets by the content of their files."""
    brands = select_brands(args.brands)
    flags = ("multi_line", "mixed_forms", "skip_unreadable")
    manner = {name: getattr(args, name) for name in flags}
    run = etl.run_etl(
        _get_spark(args), brands, args.input, args.output, _options(args), **manner
    )
    _print_json(asdict(run.report))


def _resume(args: argparse.Namespace) -> None:
    """Finish a run that stopped before both datasets were written."""
    _print_json(
        {
            "resumed": etl.resume(
                _read_input_lines(args), _open_store(args), _options(args)
            )
        }
    )


def _replay(args: argparse.Namespace) -> None:
    """Repair the quarantined lines of a run, and add their records to both datasets."""
    report = replay.replay_quarantine(_open_store(args), _options(args))
    _print_json(asdict(report) if report else {"total": 0})


def _append(args: argparse.Namespace) -> None:
    """Add the files that haven't been loaded yet to both datasets."""
    report = incremental.load_new_from_folder(
        args.input, _open_store(args), multi_line=args.multi_line
    )
    _print_json(asdict(report) if report else {"total": 0})


def _stream(args: argparse.Namespace) -> None:
    """Add files to both datasets as they arrive."""
    spark = _get_spark(args)
    job = ContinuousEtl(spark, args.output)
    job.start(stream_lines(spark, args.input), args.every).awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    """Rewrite both datasets into few large files."""
    datasets = _open_store(args).datasets
    _print_json(
        {name: compaction.compact(dataset) for name, dataset in datasets.items()}
    )


def _erase(args: argparse.Namespace) -> None:
    """Remove places from the sensitive dataset, by their placeId."""
    requests = (
        _get_spark(args).read.schema(SCHEMAS["erasure_requests"]).parquet(args.requests)
    )
    outcomes = erasure.erase(_open_store(args), requests, id_column="placeId")
    _print_json(dict(sorted(outcomes.groupBy("outcome").count().collect())))


def _check(args: argparse.Namespace) -> None:
    """Check that both datasets hold the same number of rows per brand."""
    _print_json(_open_store(args).check_in_step())


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of landed tables."""
    result = all_queries()[args.name](_get_spark(args), args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _list(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {_docstring_summary(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placeloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--log-file", help="also write the log to this file")
    parser.add_argument(
        "--log-level", default="INFO", choices=logging.getLevelNamesMapping()
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    on_a_store = (_run, _resume, _replay, _append, _stream, _compact, _erase, _check)
    for command in (*on_a_store, _query, _list):
        name = command.__name__.removeprefix("_")
        commands[name] = subparsers.add_parser(name, help=_docstring_summary(command))
        commands[name].set_defaults(command=command)
        if command in on_a_store:
            commands[name].add_argument(
                "--output", required=True, help="folder of the datasets"
            )

    commands["run"].add_argument(
        "--brands", default=",".join(BRANDS), help="comma-separated codes"
    )
    for name in ("run", "resume", "append", "stream"):
        commands[name].add_argument(
            "--input", required=True, help="folder of <brand>-*.json files"
        )
    for name in ("run", "resume", "append"):
        commands[name].add_argument(
            "--multi-line", action="store_true", help="each file is one JSON document"
        )
    for name in ("run", "resume"):
        commands[name].add_argument(
            "--skip-unreadable",
            action="store_true",
            help="go on past files that can't be read",
        )
        commands[name].add_argument(
            "--mixed-forms",
            action="store_true",
            help="each file's own text decides its form",
        )
    for name in ("run", "resume", "replay"):
        commands[name].add_argument(
            "--infer-types",
            action="store_true",
            help="store unknown fields typed, not as text",
        )
    commands["erase"].add_argument(
        "--requests", required=True, help="Parquet table of requests"
    )
    commands["stream"].add_argument(
        "--every",
        help="interval such as '1 minute'; without it, stop once the input is used up",
    )
    commands["query"].add_argument(
        "name", choices=sorted(all_queries()), metavar="name"
    )
    commands["query"].add_argument(
        "--tables", required=True, help="folder of <table>.parquet"
    )
    commands["query"].add_argument(
        "--save", help="write the whole result to this new folder"
    )
    return parser


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _read_input_lines(args: argparse.Namespace) -> DataFrame:
    if args.mixed_forms:
        lines = with_line_id(
            read_lines(_get_spark(args), args.input, skip_unreadable=True)
        )
        return classify_files(lines, BRANDS)[0]
    manner = {"multi_line": args.multi_line, "skip_unreadable": args.skip_unreadable}
    return with_line_id(read_lines(_get_spark(args), args.input, **manner))


def _options(args: argparse.Namespace) -> etl.EtlOptions:
    return etl.EtlOptions(infer_types=args.infer_types)


def _open_store(args: argparse.Namespace) -> PlaceStore:
    return PlaceStore(_get_spark(args), args.output)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _print_json(result: dict) -> None:
    print(json.dumps(result, indent=2, ensure_ascii=False))
