"""Command-line interface with one subcommand per job, for scheduled or interactive use."""

import argparse
import uuid
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from threadtone.catalog import QUERIES
from threadtone.functions.text import clean_text, or_empty
from threadtone.labelling.language import LanguageDetector
from threadtone.labelling.pretrained import pretrained_scorer, read_model
from threadtone.labelling.sentiment import LexiconScorer, Scorer
from threadtone.labelling.subjects import PRODUCT, Subjects
from threadtone.plans import daily, direct, loads
from threadtone.plans.platforms import (
    DAILY_LIMITS,
    HISTORY_LIMITS,
    LIMITS_BY_KIND,
    PLATFORMS,
    Limits,
)
from threadtone.session import build_session
from threadtone.sources.landing import ingest_folders
from threadtone.sources.search_index import SearchIndex
from threadtone.sources.tables import read_table, read_tables, stream_table, table_path
from threadtone.storage import files
from threadtone.storage.jdbc import SETTINGS_PREFIX
from threadtone.streaming.comments import (
    LabelJoin,
    CommentDeduplicator,
    ParentContextEnricher,
)
from threadtone.streaming.monitors import HourlySentiment, NegativeAlerts, PostTotals
from threadtone.streaming.sessions import DiscussionSessions
from threadtone.warehouse import upserts, views
from threadtone.warehouse.catalog_tables import CatalogWarehouse, open_warehouse
from threadtone.warehouse.compaction import compact_posts
from threadtone.warehouse.database import Database
from threadtone.warehouse.delivery import publish, purge_database
from threadtone.warehouse.loading import load_pending_comments
from threadtone.warehouse.pruning import prune_dimensions
from threadtone.warehouse.purge import purge_removed
from threadtone.warehouse.recovery import load_comment_runs


def _build_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.model:
        return pretrained_scorer(spark, read_model(spark, args.model))
    return LexiconScorer(read_table(spark, args.data, "sentiment_lexicon"))


def _read_products(spark: SparkSession, args: argparse.Namespace) -> Subjects:
    return Subjects(read_table(spark, args.data, "subject_words"), PRODUCT)


def _read_label_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_table(spark, args.data, "comment_labels")


# Job name -> job class, followed by factories for any inputs it needs besides the comment stream.
_STREAMING_JOBS = {
    "new-comments": (CommentDeduplicator,),
    "parent-context": (ParentContextEnricher,),
    "label-join": (LabelJoin, _read_label_stream),
    "hourly-sentiment": (HourlySentiment, _build_scorer),
    "negative-alerts": (NegativeAlerts, _build_scorer, _read_products),
    "post-tallies": (PostTotals, _build_scorer),
    "discussion-sessions": (DiscussionSessions,),
}


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=60)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    _save_or_show(QUERIES[args.name](spark, args.data), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables and the current_comments view."""
    warehouse = open_warehouse(spark, args.warehouse)
    warehouse.create_views()
    views.current_comments(warehouse).createOrReplaceTempView("current_comments")
    _save_or_show(spark.sql(args.statement), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse newly landed JSON Lines files into the feed tables of a data directory."""
    ingest_folders(spark, args.landing, args.data)


def _train_language(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save a language detector on the comment records, using their labels or lexicon seed words."""
    if not args.detector:
        raise SystemExit(
            "train-language needs --detector, the new folder to save it in"
        )
    records_df = read_table(spark, args.data, "comment_records")
    if args.from_seeds:
        detector = LanguageDetector.from_seeds(
            records_df, read_table(spark, args.data, "sentiment_lexicon")
        )
    else:
        detector = LanguageDetector.train(
            records_df, read_table(spark, args.data, "comment_labels")
        )
    (
        detector.calibrated(records_df, args.reject_share)
        if args.reject_share
        else detector
    ).save(args.detector)


def _build_labeller(spark: SparkSession, args: argparse.Namespace) -> loads.Labeller:
    detector = LanguageDetector.load(spark, args.detector) if args.detector else None
    return loads.Labeller(
        detector,
        _build_scorer(spark, args),
        or_empty if args.keep_markup else clean_text,
    )


def _get_database(spark: SparkSession) -> Database:
    if not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        raise SystemExit(f"this command needs --conf {SETTINGS_PREFIX}url=...")
    return Database.from_settings(spark)


def _resolve_limits(args: argparse.Namespace, defaults: Limits) -> Limits:
    return replace(
        defaults,
        **{
            field.name: getattr(args, field.name)
            for field in fields(Limits)
            if field.name in args
        },
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a platform's initial or daily runs into a warehouse."""
    job, defaults = (
        (loads.initial_load, Limits())
        if args.runs == "initial"
        else (daily.daily_increment, DAILY_LIMITS)
    )
    warehouse = open_warehouse(spark, args.warehouse)
    job(
        PLATFORMS[args.platform],
        args.data,
        warehouse,
        _build_labeller(spark, args),
        _resolve_limits(args, defaults),
    )


def _load_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all run types for both platforms into a warehouse, and repair runs with late-arriving responses."""
    warehouse = open_warehouse(spark, args.warehouse)
    loads.all_runs_load(
        args.data,
        warehouse,
        _build_labeller(spark, args),
        _resolve_limits(args, LIMITS_BY_KIND),
    )


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load or repair all runs directly in the database configured by the spark.threadtone.jdbc settings."""
    has_seeds = files.exists(spark, table_path(args.data, "sentiment_lexicon"))
    seeds_df = read_table(spark, args.data, "sentiment_lexicon") if has_seeds else None
    direct.direct_load(
        args.data,
        _get_database(spark),
        _build_labeller(spark, args),
        seeds_df,
        _resolve_limits(args, LIMITS_BY_KIND),
    )


def _load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all run types for both platforms into a warehouse, including every result page."""
    warehouse = open_warehouse(spark, args.warehouse)
    loads.history_load(
        args.data,
        warehouse,
        _build_labeller(spark, args),
        _resolve_limits(args, HISTORY_LIMITS),
    )


def _load_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load Reddit's posts-only runs into a warehouse."""
    loads.posts_only_load(
        args.data,
        open_warehouse(spark, args.warehouse),
        _resolve_limits(args, Limits()),
    )


def _load_labelled(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load comment records labelled by external models into a warehouse."""
    records_df, labels_df = read_tables(
        spark, args.data, "comment_records", "comment_labels"
    )
    warehouse = open_warehouse(spark, args.warehouse)
    load_comment_runs(warehouse, records_df, labels_df)
    load_pending_comments(warehouse, labels_df)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill sentiment for the warehouse's current comments that have no valid label from the external model."""
    records_df, labels_df = read_tables(
        spark, args.data, "comment_records", "comment_labels"
    )
    warehouse = open_warehouse(spark, args.warehouse)
    increment_id = uuid.uuid4().hex
    upserts.upsert_model_labels(warehouse, records_df, labels_df, increment_id)
    upserts.backfill_labels(
        warehouse,
        records_df,
        _build_scorer(spark, args),
        increment_id,
        "own" if args.model else "lexicon",
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge posts and comments that were removed at the source from the warehouse tables."""
    warehouse = open_warehouse(spark, args.warehouse)
    purge_removed(
        warehouse, *read_tables(spark, args.data, "post_records", "comment_records")
    )
    print(
        f"Any replaced files are in {warehouse.retired_folder}; empty it to destroy them."
    )
    if args.reindex:
        for folder in SearchIndex.build(
            views.current_posts(warehouse), args.reindex
        ).superseded_folders():
            print(
                f"{folder} is no longer searched; remove it to destroy its titles and words."
            )


def _prune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete user and time dimension rows that are no longer referenced by any post or comment."""
    prune_dimensions(open_warehouse(spark, args.warehouse))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a warehouse's posts to one current row per post."""
    compact_posts(open_warehouse(spark, args.warehouse))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish new warehouse loads to the database configured by the spark.threadtone.jdbc settings."""
    publish(_get_database(spark), open_warehouse(spark, args.warehouse))


def _purge_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge content that was removed at the source from a database populated by load-database."""
    purge_database(
        _get_database(spark),
        *read_tables(spark, args.data, "post_records", "comment_records"),
    )


def _create_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse with its tables registered in the Spark catalog. All other commands keep them up to date."""
    CatalogWarehouse(spark, args.warehouse, args.database, args.buckets).create_tables()


def _index_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a search index of a warehouse's current posts, replacing any existing index."""
    SearchIndex.build(
        views.current_posts(open_warehouse(spark, args.warehouse)), args.index
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find a platform's most relevant posts for a term in a search index."""
    term_df = spark.createDataFrame(
        [(PLATFORMS[args.platform].platform_id, args.term)],
        "platform_id INT, term STRING",
    )
    _save_or_show(
        SearchIndex(spark, args.index)
        .search(term_df, args.results)
        .orderBy("result_rank"),
        args,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the available comment records, and show or save its output."""
    job_class, *input_factories = _STREAMING_JOBS[args.job]
    job = job_class(spark, args.state, args.every)
    job.run(
        stream_table(spark, args.data, "comment_records"),
        *(factory(spark, args) for factory in input_factories),
    )
    _save_or_show(job.read(), args)


def _parse_count_or_all(text: str) -> int | None:
    if text != "all" and not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected a whole number or 'all', not {text!r}"
        )
    return None if text == "all" else int(text)


def _parse_hours_or_all(text: str) -> timedelta | None:
    hours = _parse_count_or_all(text)
    return None if hours is None else timedelta(hours=hours)


def _limit_option(
    help_text: str, parse: Callable[[str], object] = _parse_count_or_all
) -> dict:
    return {
        "type": parse,
        "default": argparse.SUPPRESS,
        "metavar": "N|all",
        "help": help_text,
    }


_REDDIT_LIMIT_OPTIONS = {
    "--max-post-age": _limit_option(
        "hours that a Reddit post may be older than its run", _parse_hours_or_all
    ),
    "--posts-per-search": _limit_option("Reddit posts taken from each search"),
}
_LIMIT_OPTIONS = {
    **_REDDIT_LIMIT_OPTIONS,
    "--earlier-video-days": _limit_option(
        "days before the run's own from which videos are taken too"
    ),
    "--videos-per-page": _limit_option(
        "results taken from each page of a YouTube search"
    ),
    "--comments-per-request": _limit_option(
        "threads taken per video, and replies per thread"
    ),
    "--all-pages": {
        "action": argparse.BooleanOptionalAction,
        "default": argparse.SUPPRESS,
        "help": "follow paging",
    },
}
_LABELLING_OPTIONS = ("--detector", "--model", "--keep-markup")
_LABELLED_LOAD_OPTIONS = ("--data", "--warehouse", *_LABELLING_OPTIONS, *_LIMIT_OPTIONS)

_ARGUMENTS = {
    **_LIMIT_OPTIONS,
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "a query from the list"},
    "statement": {
        "help": "for example: SELECT sentiment_label, count(*) FROM sentiment_fact GROUP BY 1"
    },
    "platform": {"choices": PLATFORMS},
    "runs": {"choices": ("initial", "daily")},
    "job": {"choices": _STREAMING_JOBS},
    "database": {"help": "name of the catalog's database for the tables"},
    "term": {"help": "the words to search for"},
    "--landing": {
        "required": True,
        "help": "folder with one subfolder of JSON Lines files per feed",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder of the star schema"},
    "--detector": {"help": "folder of the language detector"},
    "--from-seeds": {
        "action": "store_true",
        "help": "use no labels, only the languages of the lexicon's words",
    },
    "--reject-share": {
        "type": float,
        "help": "give 'unknown' for texts as untypical as this share of the comments",
    },
    "--buckets": {
        "type": int,
        "default": 64,
        "help": "buckets of the comments and facts; one task writes each",
    },
    "--index": {"required": True, "help": "folder of the search index"},
    "--reindex": {
        "help": "folder of a search index to build anew without the erased posts"
    },
    "--results": {"type": int, "default": 20, "help": "how many posts to find"},
    "--state": {
        "required": True,
        "help": "folder for the job's checkpoint and output tables",
    },
    "--model": {
        "help": "folder of a pretrained sentiment model to use in place of the lexicon"
    },
    "--keep-markup": {
        "action": "store_true",
        "help": "label and store comments as written",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}

_COMMANDS = {
    "query": (_run_query, "name", "--data", "--save"),
    "sql": (_run_sql, "statement", "--warehouse", "--save"),
    "ingest": (_ingest, "--landing", "--data"),
    "train-language": (
        _train_language,
        "--data",
        "--detector",
        "--from-seeds",
        "--reject-share",
    ),
    "create-catalog": (_create_catalog, "database", "--warehouse", "--buckets"),
    "load": (_load, "platform", "runs", *_LABELLED_LOAD_OPTIONS),
    "load-all": (_load_all, *_LABELLED_LOAD_OPTIONS),
    "load-database": (_load_database, "--data", *_LABELLING_OPTIONS, *_LIMIT_OPTIONS),
    "load-history": (_load_history, *_LABELLED_LOAD_OPTIONS),
    "load-posts": (_load_posts, "--data", "--warehouse", *_REDDIT_LIMIT_OPTIONS),
    "load-labelled": (_load_labelled, "--data", "--warehouse"),
    "backfill": (_backfill, "--data", "--warehouse", "--model"),
    "purge": (_purge, "--data", "--warehouse", "--reindex"),
    "purge-database": (_purge_database, "--data"),
    "index-posts": (_index_posts, "--warehouse", "--index"),
    "search": (_search, "platform", "term", "--index", "--results", "--save"),
    "prune": (_prune, "--warehouse"),
    "compact": (_compact, "--warehouse"),
    "publish": (_publish, "--warehouse"),
    "stream": (_run_stream, "job", "--data", "--state", "--model", "--every", "--save"),
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadtone",
        description="Opinion analysis of Reddit and YouTube comments.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
    else:
        args.run(build_session(args.master, dict(args.conf)), args)
