"""Platform IDs and warehouse keys. Keys are derived from content, so they are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REDDIT, YOUTUBE = 1, 2
PLATFORM_NAMES = {REDDIT: "Reddit", YOUTUBE: "YouTube"}

_WATCH_URL = "https://www.youtube.com/watch?v="


def platform_name(platform_id: Column | str) -> Column:
    """Return the platform name, or null for an unknown ID."""
    name_map = F.map_from_arrays(
        F.lit(list(PLATFORM_NAMES)), F.lit(list(PLATFORM_NAMES.values()))
    )
    return F.try_element_at(name_map, platform_id)


def video_url(video_id: Column | str) -> Column:
    """Return the watch URL of a YouTube video."""
    return F.concat(F.lit(_WATCH_URL), video_id)


def strip_kind_prefix(full_name: Column | str) -> Column:
    """Extract the ID from a Reddit fullname such as 't1_abc'. Return null if there is no prefix."""
    return F.get(F.split(full_name, "_"), 1)


def user_id(
    platform_id: Column | str, username: Column | str, attempt: int = 0
) -> Column:
    """Return a non-negative 63-bit hash of an account, salted with ``attempt``, or null for a null username."""
    return F.when(
        F.isnotnull(username),
        F.shiftrightunsigned(F.xxhash64(F.lit(attempt), platform_id, username), 1),
    )


def name_based_uuid(*parts: Column) -> Column:
    """Return a version 3 UUID of the given values. They are joined with ':', so only the last may be free text."""
    digest = F.md5(
        F.concat_ws(
            ":", *(F.coalesce(part.cast("string"), F.lit("")) for part in parts)
        )
    )
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
