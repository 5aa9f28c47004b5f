"""Time-based split of runs into training and holdout sets."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_START = datetime(2024, 12, 30, tzinfo=UTC)


def is_held_out(holdout_start: datetime = HOLDOUT_START) -> Column:
    """Return whether a record's run belongs to the holdout set."""
    return F.col("run_at") >= F.lit(holdout_start)
