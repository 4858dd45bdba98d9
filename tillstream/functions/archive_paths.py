"""Path helpers for the raw archive, which uses the directory layout `/<topic>/<epoch seconds>/`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.clock import floor_seconds

PART_NAME_FORMAT = "part-%.15s.json"


def archive_directory(
    topic: Column, timestamp: Column, interval_seconds: int = 1
) -> Column:
    """Return the archive directory for `timestamp`, where each directory covers `interval_seconds`."""
    return F.concat(
        F.lit("/"),
        topic,
        F.lit("/"),
        floor_seconds(timestamp, interval_seconds).cast("string"),
    )


def part_name(seed: Column) -> Column:
    """Build a part file name from the SHA-256 hash of `seed`."""
    return F.format_string(PART_NAME_FORMAT, F.sha2(seed, 256))


def path_topic(file_path: Column) -> Column:
    return F.split_part(file_path, F.lit("/"), F.lit(2))


def path_time(file_path: Column) -> Column:
    return F.timestamp_seconds(
        F.split_part(file_path, F.lit("/"), F.lit(3)).try_cast("bigint")
    )
