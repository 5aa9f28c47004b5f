"""Helpers shared by all five feeds for handling failed and duplicate responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.operators.ranking import first_per_group


def filter_successful(responses: DataFrame) -> DataFrame:
    """Return the responses that have no error."""
    return responses.where(F.isnull("error_reason"))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def latest_successful_responses(
    responses: DataFrame, *request_columns: str
) -> DataFrame:
    """Return the latest successful response per run and request, where ``request_columns`` identify a request."""
    return first_per_group(
        filter_successful(responses),
        [*request_columns, "run_at"],
        F.desc("response_id"),
    )


def item_count(items: Column | str) -> Column:
    """Return the size of an array column, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))
