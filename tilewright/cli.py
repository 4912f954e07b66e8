"""Curate a microscopy image catalogue into knowledge-base records, from tables or raw files."""

import argparse
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tilewright.jobs.batch import RunStore
from tilewright.jobs.curate import curate_from_paths, load_inputs
from tilewright.jobs.ingest import load_catalogues
from tilewright.jobs.legacy import curate_legacy_from_paths
from tilewright.jobs.outputs import Curated, Run, RunOutputs
from tilewright.jobs.release import release_quarantined_records
from tilewright.jobs.snapshots import review_snapshots
from tilewright.session import build_session
from tilewright.sources import filesystem
from tilewright.sources.tables import write_table
from tilewright.sources.tsv import write_tsv
from tilewright.vocabulary import BAD_FILES_NAME, RELEASE_BAD_FILES_NAME, WARNINGS_NAME

_HELP = {
    "doi": "regular expression for the DOIs to curate; | joins several",
    "dataset": "name of the dataset, used in the names of the outputs",
    "year": "batch year, used in labels",
    "curator": "curator, as the knowledge base knows them",
    "template": "anatomical template that all listed files are aligned to",
    "images": "catalogue: a Parquet table, or a JSON file or folder of them, plain or gzipped",
    "listing": "image files: a Parquet table, or a CSV file or folder of them",
    "reporters": "genotypes of the effectors: a Parquet table or CSV",
    "denylist": "stochastic effectors: a Parquet table or TSV",
    "constructs": "constructs of the lines: a Parquet table or TSV",
    "known_constructs": "hold back records of other constructs than these: a Parquet table or TSV with 'construct'",
    "fixes": "Parquet table of corrections to the constructs",
    "data": "folder of Parquet tables",
    "requests": "Parquet table of requested runs",
    "current": "the newer snapshot: a Parquet table or JSON",
    "previous": "the earlier snapshot: a Parquet table or JSON",
    "catalogues": "a JSON file or a folder of them, plain or gzipped",
    "out": "folder for the outputs",
}
_MAIN_INPUTS = ("images", "reporters", "denylist", "constructs")
_RUN_PARAMETERS = ("doi", "dataset", "year", "curator")


def _print_status_counts(rows: DataFrame) -> None:
    for status, count in sorted(rows.groupBy("status").count().collect()):
        print(status, count, sep="\t")


def _warn_about_bad_files(spark: SparkSession, report: str) -> None:
    if filesystem.exists(spark, report):
        print(f"Some files could not be loaded; see {report}", file=sys.stderr)


def _print_run_summary(outputs: RunOutputs, result: Curated) -> None:
    _print_status_counts(result.records)
    _warn_about_bad_files(outputs.spark, outputs.path(BAD_FILES_NAME))
    if result.n_warnings:
        report = outputs.path(WARNINGS_NAME)
        print(
            f"Sexes and areas without a term: {result.n_warnings}; see {report}",
            file=sys.stderr,
        )


def _run(args: argparse.Namespace, template: str | None = None) -> Run:
    doi_pattern = tuple(args.doi.split("|")) if args.literal else args.doi
    return Run(
        doi_pattern, args.dataset, args.year, args.curator, args.run_date, template
    )


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Curate one dataset from the catalogue."""
    config = _run(args)
    result = curate_from_paths(
        spark,
        config,
        args.images,
        args.reporters,
        args.denylist,
        args.constructs,
        args.out,
    )
    _print_run_summary(RunOutputs(spark, args.out, config), result)


def _legacy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Curate one dataset from a listing of aligned image files."""
    config = _run(args, args.template)
    result = curate_legacy_from_paths(
        spark, config, args.listing, args.constructs, args.out, args.known_constructs
    )
    _print_run_summary(RunOutputs(spark, args.out, config), result)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Release the records of an earlier curate command that fixes make loadable; repeat that command's options."""
    config = _run(args)
    images, lookups, bad_files = load_inputs(
        spark, args.images, args.reporters, args.denylist, args.constructs, config
    )
    try:
        _print_status_counts(
            release_quarantined_records(
                config,
                images,
                lookups,
                spark.read.parquet(args.fixes),
                args.out,
                bad_files,
            )
        )
    finally:
        _warn_about_bad_files(
            spark, RunOutputs(spark, args.out, config).path(RELEASE_BAD_FILES_NAME)
        )


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Curate every requested dataset that is not finished yet."""
    images, lookups, bad_files = load_inputs(
        spark, args.images, args.reporters, args.denylist, args.constructs
    )
    if bad_files is not None:
        write_tsv(bad_files, f"{args.out}/bad_files")
    RunStore(spark, args.out).curate(spark.read.parquet(args.requests), images, lookups)


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the publications that came and went between two snapshots, and show a record of each side by side."""
    _print_status_counts(
        review_snapshots(
            spark, args.current, args.previous, args.out, args.place
        ).publications
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add JSON catalogues to a table that the other commands take as a snapshot."""
    load_catalogues(spark, args.catalogues, args.out)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the queries on a data folder, and write its result as a Parquet table of the same name."""
    write_table(args.query(spark, args.data), args.out, args.query.__name__)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return pkgutil.resolve_name(f"tilewright.queries.{module}:{function or name}")
    except (ImportError, AttributeError, ValueError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


_COMMANDS = {
    "curate": (_curate, (*_RUN_PARAMETERS, *_MAIN_INPUTS)),
    "legacy": (_legacy, (*_RUN_PARAMETERS, "template", "listing", "constructs")),
    "release": (_release, (*_RUN_PARAMETERS, *_MAIN_INPUTS, "fixes")),
    "batch": (_batch, ("requests", *_MAIN_INPUTS)),
    "compare": (_compare, ("current", "previous")),
    "load": (_load, ("catalogues",)),
    "query": (_query, ("data",)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tilewright", description=__doc__)
    commands = parser.add_subparsers(required=True)
    for name, (action, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in (*options, "out"):
            command.add_argument(f"--{option}", required=True, help=_HELP[option])
        if "dataset" in options:
            today = datetime.now(timezone.utc).date()
            command.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=today,
                help="default: today, in UTC",
            )
            command.add_argument(
                "--literal",
                action="store_true",
                help="take --doi as exact DOIs, joined by |",
            )
    commands.choices["legacy"].add_argument(
        "--known-constructs", help=_HELP["known_constructs"]
    )
    commands.choices["compare"].add_argument(
        "--place", type=int, default=1, help="of the records to show, from 0"
    )
    commands.choices["query"].add_argument(
        "query", type=_find_query, help="for example audit.selection_funnel"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.action(build_session(), args)
