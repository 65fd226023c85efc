"""Command-line interface: ``python -m halfstar list | run | load | study | study-lines``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from fractions import Fraction

from halfstar.jobs.ingest import load_delivery
from halfstar.jobs.study import SOURCE_FORMATS, run_study, study_lines
from halfstar.operators.split import HOLDOUT_SHARE, SEED
from halfstar.plans.registry import QUERIES
from halfstar.session import build_session
from halfstar.sources.lines import read_text_lines
from halfstar.sources.sinks import write_table


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.query]
    output_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    result = query(build_session(options.master), options.data, **output_kwargs)
    if options.output and not output_kwargs:
        result = write_table(result, f"{options.output}/{options.query}")
    result.show(options.rows, truncate=80)


def _load_ratings(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    ratings, movies = (
        read_text_lines(spark, path) for path in (options.ratings, options.movies)
    )
    loaded = load_delivery(ratings, movies, options.output)
    print(f"Stored {loaded.count()} ratings in {options.output}/ratings")


def _run_study_command(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    leaderboard = run_study(
        spark,
        options.source,
        options.output,
        options.format,
        options.share,
        options.seed,
    )
    leaderboard.orderBy("step").show(truncate=False)


def _run_study_lines_command(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    leaderboard = study_lines(
        spark,
        options.ratings,
        options.movies,
        options.output,
        options.share,
        options.seed,
    )
    leaderboard.orderBy("step").show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "halfstar", description="Analyse and predict movie ratings."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit gives"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        action=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", help="run one query and show its first rows"
    )
    run_parser.set_defaults(action=_run_query)
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder with the Parquet tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the job's tables or the query's whole result"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )

    load_parser = subparsers.add_parser(
        "load", help="join plain text files into a table by rating year"
    )
    load_parser.set_defaults(action=_load_ratings)
    load_parser.add_argument(
        "ratings", help="file or folder with lines of user::movie::rating::time"
    )
    load_parser.add_argument(
        "movies", help="file or folder with lines of movie::title::genres"
    )
    load_parser.add_argument("output", help="folder for the table and the quarantine")

    study_parser = subparsers.add_parser("study", help="run or resume the whole study")
    study_parser.set_defaults(action=_run_study_command)
    study_parser.add_argument(
        "source", help="Parquet table of archives, or folder of zip or text files"
    )
    study_parser.add_argument(
        "--format", choices=SOURCE_FORMATS, default="table", help="of the source"
    )

    lines_parser = subparsers.add_parser(
        "study-lines", help="the same from text files of any names"
    )
    lines_parser.set_defaults(action=_run_study_lines_command)
    lines_parser.add_argument(
        "ratings", help="file, folder or Parquet table of rating lines"
    )
    lines_parser.add_argument(
        "movies", help="file, folder or Parquet table of catalogue lines"
    )

    for subparser in (study_parser, lines_parser):
        subparser.add_argument("output", help="folder for the results")
        subparser.add_argument(
            "--share",
            type=Fraction,
            default=HOLDOUT_SHARE,
            help="held out (default: %(default)s)",
        )
        subparser.add_argument(
            "--seed", type=int, default=SEED, help="of the split (default: %(default)s)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    options.action(options)
