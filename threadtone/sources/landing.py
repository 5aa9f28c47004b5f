"""Ingest raw JSON Lines from the collectors, one response per line, into typed feed tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from threadtone.functions.json_objects import (
    element_count,
    cast_if_type_matches,
    json_type,
    with_json_members,
)
from threadtone.functions.times import parse_iso_time, utc_date
from threadtone.operators.concurrency import run_concurrently
from threadtone.operators.joins import lookup_join
from threadtone.operators.partitioning import repartition_if_needed
from threadtone.sources.tables import (
    FEED_SCHEMAS,
    FILE_STREAM_OPTIONS,
    RUN_DAY,
    table_path,
)
from threadtone.storage.files import list_names, write_once
from threadtone.storage.scratch import materialize
from threadtone.streaming.batches import run_batches

QUARANTINE_TABLE = "quarantine"

# Feed table columns whose names differ from their keys in the raw JSON.
_JSON_KEY_BY_COLUMN = {
    "comments_json": "comments",
    "search_query": "query",
    "next_page_token": "nextPageToken",
}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, where available, its ``response_id``, ``run_at`` and ``item_count``.

    A line is 'corrupt' unless it is a single JSON object, 'invalid' if its ID, run timestamp or payload is
    malformed, 'failed' if it reports an error, and otherwise 'ok'.
    """
    members = F.col("members")
    payload = F.when(F.col("feed") == "reddit_trees", members["comments"]).otherwise(
        members["items"]
    )
    has_payload = payload.isNotNull() & ~F.is_variant_null(payload)
    parsed_columns = {
        "response_id": cast_if_type_matches(members["response_id"], "BIGINT"),
        "run_at": parse_iso_time(cast_if_type_matches(members["run_at"], "STRING")),
        "item_count": F.when(has_payload, element_count(payload)).otherwise(0),
    }
    status = (
        F.when(members.isNull(), "corrupt")
        .when(
            F.isnull("response_id") | F.isnull("run_at") | F.isnull("item_count"),
            "invalid",
        )
        .when(json_type(members["error_reason"]) != "null", "failed")
        .otherwise("ok")
    )
    is_accepted = F.col("status").isin("ok", "failed")
    validated_columns = {
        "response_id": F.when(is_accepted, F.col("response_id")),
        "run_at": F.when(is_accepted, F.col("run_at")),
        "item_count": F.when(F.col("status") == "ok", F.col("item_count")),
        "readable": F.when(is_accepted, F.col("readable")),
    }
    classified = (
        with_json_members(repartition_if_needed(lines), "line_text")
        .withColumns(parsed_columns)
        .withColumn("status", status)
    )
    return classified.withColumns(validated_columns).drop("members")


def _parse_responses(lines: DataFrame, feed: str) -> DataFrame:
    """Parse accepted lines with their feed's schema. Values and items of the wrong type become null."""
    schema = StructType.fromDDL(FEED_SCHEMAS[feed])
    # Spark nulls the whole array if one element has the wrong type, so read items as strings and parse each separately.
    types = {
        field.name: ArrayType(StringType()) if field.name == "items" else field.dataType
        for field in schema
    }
    raw_schema = StructType(
        [
            StructField(_JSON_KEY_BY_COLUMN.get(name, name), dtype)
            for name, dtype in types.items()
        ]
    )
    responses = lines.select(
        F.inline(F.array(F.from_json("readable", raw_schema, {"timeZone": "UTC"})))
    ).toDF(*types)
    if "items" not in types:
        return responses
    item_type = schema["items"].dataType.elementType
    items = F.transform(
        "items", lambda item: F.when(item.startswith("{"), F.from_json(item, item_type))
    )
    return responses.withColumn("items", items)


def _is_new_or_day_partitioned(spark: SparkSession, path: str) -> bool:
    """Check whether a feed table is new or partitioned by day. Spark cannot read a table with mixed partitioning."""
    loads = list_names(spark, path)
    return not loads or all(
        name.startswith(f"{RUN_DAY}=")
        for name in list_names(spark, f"{path}/{loads[0]}")
    )


def ingest_lines(lines: DataFrame, data_dir: str, load_id: str) -> DataFrame:
    """Append 'ok' and 'failed' lines to their feed's table in ``data_dir``, and return the status of each line.

    All other lines, including those of unknown feeds, go to the ``quarantine`` table with their raw text. ``lines``
    has ``feed``, ``line_text`` and any source metadata columns. The write is idempotent per ``load_id``.

    Responses are partitioned by run date, even if they arrive late, so a load reads only the partitions it needs.
    """
    is_parseable = F.isnotnull("readable") & F.col("feed").isin(*FEED_SCHEMAS)
    routing_columns = {
        "route": F.when(is_parseable, F.col("feed")).otherwise(QUARANTINE_TABLE),
        "line_text": F.when(~is_parseable, F.col("line_text")),
    }
    routed = materialize(
        classify_lines(lines).withColumns(routing_columns), partition_by=["route"]
    )

    def write_route(route: str) -> None:
        df = routed.where(F.col("route") == route)
        path = table_path(data_dir, route)
        partition_columns = []
        df = (
            df.select(*lines.columns, "status")
            if route == QUARANTINE_TABLE
            else _parse_responses(df, route)
        )
        if route != QUARANTINE_TABLE and _is_new_or_day_partitioned(
            lines.sparkSession, path
        ):
            df = df.withColumn(RUN_DAY, utc_date("run_at")).hint("rebalance", RUN_DAY)
            partition_columns = [RUN_DAY]
        write_once(df, f"{path}/load={load_id}", partition_columns)

    run_concurrently(
        lines.sparkSession,
        *(partial(write_route, route) for route in (*FEED_SCHEMAS, QUARANTINE_TABLE)),
    )
    metadata_columns = [name for name in lines.columns if name != "line_text"]
    return routed.select(
        *metadata_columns, "status", "response_id", "run_at", "item_count"
    )


def ingest_folders(spark: SparkSession, landing_dir: str, data_dir: str) -> None:
    """Ingest the files added to ``<landing_dir>/<feed>/`` since the last call, each exactly once."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    source_file = F.col("_metadata.file_path").alias("source_file")
    # Use a glob pattern so that a missing feed directory is not an error.
    feed_streams = [
        reader.text(f"{landing_dir}/{{{feed}}}").select(
            source_file, F.lit(feed).alias("feed"), "value"
        )
        for feed in FEED_SCHEMAS
    ]
    lines = reduce(DataFrame.unionByName, feed_streams).withColumnRenamed(
        "value", "line_text"
    )
    run_batches(
        lines,
        f"{data_dir}/ingest_checkpoint",
        lambda batch, load_id: ingest_lines(batch, data_dir, load_id),
    )


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count the parseable lines per feed, top-level key and JSON type, with the first and last line ID of each."""
    entries = F.transform(
        F.map_entries("members"),
        lambda entry: F.struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        ),
    )
    # Add a null-key sentinel entry to each line, so that a single pass counts both keys and lines.
    line_sentinel = F.array(F.lit(None).cast("struct<field string, json_type string>"))
    counts = materialize(
        with_json_members(repartition_if_needed(lines), "line_text")
        .select("feed", "line_id", F.inline(F.concat(entries, line_sentinel)))
        .groupBy("feed", "field", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
    totals = counts.where(F.isnull("field")).select(
        "feed", F.col("line_count").alias("lines")
    )
    share = (F.col("line_count") / F.col("lines")).alias("line_share")
    return lookup_join(counts.where(F.isnotnull("field")), totals, ["feed"]).select(
        "feed",
        "field",
        "json_type",
        "line_count",
        share,
        "first_line_id",
        "last_line_id",
    )
