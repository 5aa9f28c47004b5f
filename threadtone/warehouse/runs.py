"""Identify the rows that a job wrote for a collection run so that they can be replaced."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.identifiers import PLATFORM_NAMES
from threadtone.functions.times import is_in_timestamps
from threadtone.warehouse.rows import build_sentiment_id

POSTS_ONLY = "posts_only"
# Jobs that process every run kind: ALL_KINDS applies the usual limits, while HISTORY includes all result pages.
ALL_KINDS, HISTORY = "all", "history"

# A job emits each post and comment once per run, so ``seq`` only distinguishes its rows from those of other jobs
# and from source records.
_SEQ_BY_RUN_KIND = {"initial": -1, "daily": -2, HISTORY: -3, ALL_KINDS: -4}


@dataclass(frozen=True)
class RunJob:
    """The load job for one platform and run kind. Runs are identified by their timestamp in epoch microseconds."""

    platform_id: int
    run_kind: str

    @classmethod
    def named(cls, name: str) -> "RunJob":
        """Parse a job from its :attr:`name`."""
        candidates = (
            cls(platform_id, name.partition("-")[2]) for platform_id in PLATFORM_NAMES
        )
        return next(job for job in candidates if job.name == name)

    @property
    def name(self) -> str:
        """The ``<platform>-<run_kind>`` name that identifies this job's loads."""
        return f"{PLATFORM_NAMES[self.platform_id].lower()}-{self.run_kind}"

    def as_records(self, extracted: DataFrame) -> DataFrame:
        """Tag extracted posts or comments with this job's ``platform_id`` and ``seq``."""
        extracted = extracted.withColumn("platform_id", F.lit(self.platform_id))
        if self.run_kind != POSTS_ONLY:
            return extracted.withColumn(
                "seq", F.lit(_SEQ_BY_RUN_KIND[self.run_kind]).cast("long")
            )
        # With no version, ``seq`` identifies the run. The latest run has the lowest ``seq``, making its post current.
        return extracted.withColumns(
            {"seq": -F.unix_micros("run_at"), "run_at": F.lit(None).cast("timestamp")}
        )

    def run_of_rows(self) -> Column:
        """Return the run id expression for post, comment or fact rows written by this job."""
        return (
            -F.col("seq") if self.run_kind == POSTS_ONLY else F.unix_micros("version")
        )

    def keys_in(self, stored_rows: DataFrame, run_ids: Collection[int]) -> DataFrame:
        """Return keys that match exactly the post, comment or fact rows this job wrote for ``run_ids``."""
        candidates = stored_rows.where(F.col("platform_id") == self.platform_id)
        if self.run_kind == POSTS_ONLY:
            return (
                candidates.where(F.col("seq").isin([-run_id for run_id in run_ids]))
                .select("platform_id", "seq")
                .distinct()
            )
        candidates = candidates.where(is_in_timestamps("version", run_ids))
        job_seq = F.lit(_SEQ_BY_RUN_KIND[self.run_kind])
        if "seq" in stored_rows.columns:
            return (
                candidates.where(F.col("seq") == job_seq)
                .select("platform_id", "version", "seq")
                .distinct()
            )
        return (
            candidates.withColumn("seq", job_seq)
            .where(F.col("sentiment_id") == build_sentiment_id("version"))
            .select("sentiment_id")
        )


@dataclass(frozen=True)
class RunReplacement:
    """A single attempt by a job to overwrite a set of runs.

    Each attempt has its own load id and inserts only missing rows into the shared dimensions. A retry after a
    failure therefore completes the dimensions even if more responses have arrived in the meantime.
    """

    job: RunJob
    runs: Collection[int]
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __str__(self) -> str:
        return f"{self.job.name}-{self.attempt}"
