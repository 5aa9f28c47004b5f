"""Record validation against a serving database's strict column types: non-nullable columns and unsigned integers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.labels import UNKNOWN
from threadtone.operators.concurrency import run_concurrently
from threadtone.operators.records import deduplicate_records
from threadtone.storage.append_tables import Table
from threadtone.warehouse import rows
from threadtone.warehouse.schema import COMMENT_DIM, POST_DIM, QUARANTINED_RECORDS
from threadtone.warehouse.store import Warehouse
from threadtone.warehouse.tombstones import exclude_purged

_INT16_RANGE = (-(2**15), 2**15 - 1)
_UINT32_RANGE = (0, 2**32 - 1)
_NON_NEGATIVE_RANGE = (0, 2**63 - 1)

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


class Constraint(NamedTuple):
    """A not-null constraint on a warehouse column, with its source SQL expression and optional numeric bounds."""

    column_name: str
    source: str
    bounds: tuple[int, int] | None = None

    def violation(self) -> Column:
        """Return the violation type, 'null' or 'out_of_range', or null if the value is valid."""
        value = F.expr(self.source)
        null_check = F.when(value.isNull(), "null")
        return (
            null_check.when(~value.between(*self.bounds), "out_of_range")
            if self.bounds
            else null_check
        )

    def finding(self) -> Column:
        """Return a struct of the column name, the violation type and, for numeric columns, the checked value."""
        return F.struct(
            F.lit(self.column_name).alias("column_name"),
            self.violation().alias("violation"),
            F.expr(self.source if self.bounds else "NULL")
            .cast("bigint")
            .alias("bad_value"),
        )


_SCORE_CONSTRAINT = Constraint("engagement_score", "score", _UINT32_RANGE)
_TIME_CONSTRAINT = Constraint(
    "time_id", "unix_seconds(created_at)", _NON_NEGATIVE_RANGE
)

CONSTRAINTS = {
    POST_DIM: (
        Constraint("title", "title"),
        Constraint("description", "body"),
        Constraint("url", "url"),
        _SCORE_CONSTRAINT,
        _TIME_CONSTRAINT,
    ),
    COMMENT_DIM: (
        Constraint("user_id", "author"),
        Constraint("comment_text", "body"),
        _SCORE_CONSTRAINT,
        Constraint("comment_depth", "depth", _INT16_RANGE),
        _TIME_CONSTRAINT,
    ),
}


def _satisfies_constraints(table: Table) -> Column:
    return F.coalesce(
        *(constraint.violation() for constraint in CONSTRAINTS[table])
    ).isNull()


def _build_quarantine_rows(records: DataFrame, table: Table) -> DataFrame:
    check_results = F.array(
        *(constraint.finding() for constraint in CONSTRAINTS[table])
    )
    return deduplicate_records(records.where(~_satisfies_constraints(table))).select(
        F.lit(table.name).alias("target_table"),
        "seq",
        F.to_json(F.struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("record_json"),
        F.filter(check_results, lambda result: result["violation"].isNotNull()).alias(
            "violations"
        ),
    )


def validate_and_load(
    warehouse: Warehouse, posts: DataFrame, comments: DataFrame, load_id: str
) -> None:
    """Quarantine entire records that violate a constraint, and append valid records to their dimension tables."""
    posts, comments = (
        exclude_purged(warehouse, records) for records in (posts, comments)
    )
    quarantine_rows = _build_quarantine_rows(posts, POST_DIM).unionByName(
        _build_quarantine_rows(comments, COMMENT_DIM)
    )
    valid_posts = deduplicate_records(posts.where(_satisfies_constraints(POST_DIM)))
    valid_comments = deduplicate_records(
        comments.where(_satisfies_constraints(COMMENT_DIM))
    ).withColumn("language", F.lit(UNKNOWN))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(QUARANTINED_RECORDS, quarantine_rows, load_id),
        lambda: warehouse.append(POST_DIM, rows.build_post_rows(valid_posts), load_id),
        lambda: warehouse.append(
            COMMENT_DIM, rows.build_comment_rows(valid_comments), load_id
        ),
    )


def read_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per quarantined record and invalid column."""
    return warehouse.read(QUARANTINED_RECORDS).select(
        "target_table", "seq", F.inline("violations")
    )
