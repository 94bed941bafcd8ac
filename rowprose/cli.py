"""Command-line interface: `python -m rowprose COMMAND`.

The exit status is 0 on success, 1 if a corpus fails its audit, and 2 if an input or setting is missing or invalid.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from rowprose.config import load_config
from rowprose.functions.chat import DECILES, LabelScheme
from rowprose.operators.sample import SEED
from rowprose.operators.validate import TOKEN_LIMIT, Checks
from rowprose.plans.audit import N_PREVIEWS, audit_corpus
from rowprose.plans.build import read_blocks, run_build
from rowprose.plans.ingest import SurveyStore
from rowprose.plans.resume import run_resumable_build
from rowprose.plans.subset import SubsetSettings, sample_corpus
from rowprose.queries import all_queries
from rowprose.session import get_session
from rowprose.sources import files
from rowprose.workspace import OUTPUT_SETTING

OK, FAILED_AUDIT, BAD_INPUT = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowprose").setLevel(logging.INFO)
    try:
        return arguments.run(arguments)
    except (FileNotFoundError, ValueError) as error:
        print(f"rowprose: {error}", file=sys.stderr)
        return BAD_INPUT


def _run_build(arguments: argparse.Namespace) -> int:
    config = load_config(arguments.config)
    if arguments.resume_by:
        run_resumable_build(get_session(), config, arguments.resume_by)
    else:
        run_build(get_session(), config)
    return OK


def _run_ingest(arguments: argparse.Namespace) -> int:
    config = load_config(arguments.config)
    spark = get_session()
    SurveyStore(spark, arguments.store, config.profile).load(read_blocks(spark, config))
    return OK


def _run_validate(arguments: argparse.Namespace) -> int:
    checks = Checks(token_limit=arguments.token_limit).exempting(*arguments.exempt)
    if arguments.hide_matches:
        checks = checks.without_echo()
    return (
        OK
        if audit_corpus(
            get_session(), arguments.corpus, checks, arguments.samples
        ).passed
        else FAILED_AUDIT
    )


def _run_sample(arguments: argparse.Namespace) -> int:
    checks = (
        None
        if arguments.valid_within is None
        else Checks(token_limit=arguments.valid_within)
    )
    label_scheme = LabelScheme(arguments.marker, arguments.deciles)
    settings = SubsetSettings(arguments.total, label_scheme, arguments.seed, checks)
    sample_corpus(get_session(), arguments.corpus, arguments.output, settings)
    return OK


def _run_query(arguments: argparse.Namespace) -> int:
    spark = get_session()
    query = all_queries()[arguments.name]
    if arguments.output:
        spark.conf.set(OUTPUT_SETTING, arguments.output)
        result_path = files.require_safe_to_overwrite(
            spark, f"{arguments.output}/{arguments.name}", "parquet"
        )
        query(spark, arguments.data_dir).write.parquet(result_path, mode="overwrite")
    else:
        query(spark, arguments.data_dir).show(truncate=60)
    return OK


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")
    return OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowprose", description="Build, audit and sample chat datasets on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    build = add_command(
        "build", _run_build, "turn CSV files or a table into a JSON-lines corpus"
    )
    build.add_argument("--config", required=True, help="a TOML, JSON or YAML file")
    build.add_argument(
        "--resume-by",
        metavar="COLUMN",
        help="build a table in parts, continuing a stopped run",
    )

    ingest = add_command(
        "ingest", _run_ingest, "load CSV files into a stored, anonymised table"
    )
    ingest.add_argument("--config", required=True, help="a TOML, JSON or YAML file")
    ingest.add_argument("--store", required=True, help="the table's folder")

    validate = add_command(
        "validate",
        _run_validate,
        "check a corpus for broken structure, leaks and length",
    )
    validate.add_argument("corpus", help="a JSON-lines file, folder or pattern")
    validate.add_argument(
        "--samples",
        type=int,
        default=N_PREVIEWS,
        help="records to preview (%(default)s)",
    )
    validate.add_argument(
        "--token-limit",
        type=int,
        default=TOKEN_LIMIT,
        help="longer is long (%(default)s)",
    )
    validate.add_argument(
        "--exempt",
        action="append",
        default=[],
        metavar="TEXT",
        help="no leak follows this text",
    )
    validate.add_argument(
        "--hide-matches",
        action="store_true",
        help="keep leaked numbers out of the report",
    )

    sample = add_command(
        "sample",
        _run_sample,
        "write a shuffled subset with equally many records per decile",
    )
    sample.add_argument("corpus", help="a JSON-lines file, folder or pattern")
    sample.add_argument("output", help="the folder that the subset replaces")
    sample.add_argument(
        "--total",
        type=int,
        default=SubsetSettings.total,
        help="records in all (%(default)s)",
    )
    sample.add_argument(
        "--deciles",
        type=int,
        default=DECILES.n_classes,
        help="number of classes (%(default)s)",
    )
    sample.add_argument(
        "--marker",
        default=DECILES.marker,
        help="the words before a label (%(default)s)",
    )
    sample.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="another seed draws other records (%(default)s)",
    )
    sample.add_argument(
        "--valid-within",
        type=int,
        metavar="TOKENS",
        help="draw only valid records up to this length",
    )

    query = add_command(
        "query", _run_query, "run a ready-made query on a folder of Parquet tables"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the queries command"
    )
    query.add_argument("data_dir", help="the folder of the tables")
    query.add_argument(
        "--output",
        help="a folder for the result and all else that is written; or show the first rows",
    )

    add_command("queries", _list_queries, "list the ready-made queries")
    return parser
