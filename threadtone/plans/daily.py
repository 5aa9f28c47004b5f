"""Daily incremental load, implemented as a stream over the files that land in a platform's feeds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.times import is_in_timestamps
from threadtone.plans.loads import Labeller, LoadJob, count_responses
from threadtone.plans.platforms import DAILY_LIMITS, Limits, Platform
from threadtone.sources.tables import stream_table
from threadtone.storage.scratch import Workspace
from threadtone.streaming.batches import run_batches
from threadtone.warehouse.store import Warehouse


def _stream_responses(job: LoadJob, data_dir: str) -> DataFrame:
    """Union all feeds into one stream, so that a micro-batch holds the searches and comments of the same runs."""
    streams = (
        stream_table(job.warehouse.spark, data_dir, feed).select(
            "run_at", F.struct("*").alias(feed)
        )
        for feed in job.platform.feeds
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def _load_batch(job: LoadJob, data_dir: str, batch_df: DataFrame) -> None:
    with Workspace(job.warehouse.spark) as workspace:
        # Materialize the micro-batch; otherwise every use would re-read all columns of all feeds.
        stored_df = workspace.store(batch_df)
        feed_dfs = {
            feed: stored_df.select(f"{feed}.*").where(F.isnotnull("response_id"))
            for feed in job.platform.feeds
        }
        batch_feeds = job.with_own_searches(feed_dfs)
        batch_counts = count_responses(batch_feeds)
        if due_runs := job.due_among(
            job.landed_runs(job.read_feeds(data_dir, batch_counts))
        ):
            complete_runs = {
                run for run in due_runs if due_runs[run] == batch_counts[run]
            }
            reread_feeds = job.read_feeds(data_dir, due_runs.keys() - complete_runs)
            is_complete = is_in_timestamps("run_at", complete_runs)
            job.load(
                {
                    feed: df.where(is_complete).unionByName(reread_feeds[feed])
                    for feed, df in batch_feeds.items()
                },
                due_runs,
            )


def daily_increment(
    platform: Platform,
    data_dir: str,
    warehouse: Warehouse,
    labeller: Labeller,
    limits: Limits = DAILY_LIMITS,
) -> None:
    """Load the platform's 'daily' runs from the files that have landed since the last call, then stop.

    If a run arrives in parts, in any order, it is reloaded from all parts that have landed. Only the dates of those
    runs are re-read. The load is idempotent, so redelivered responses have no effect.
    """
    job = LoadJob(platform, "daily", warehouse, labeller, limits)
    checkpoint_dir = f"{warehouse.folder}/streams/{job.identity.name}/checkpoint"
    run_batches(
        _stream_responses(job, data_dir),
        checkpoint_dir,
        lambda batch_df, _: _load_batch(job, data_dir, batch_df),
    )
