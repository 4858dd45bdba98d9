"""Batch and streaming reads of bronze tables, including those rewritten by maintenance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.relational import empty_table
from tillstream.schemas import BRONZE_SCHEMA, OFFSETS_SCHEMA
from tillstream.sources.lake import Lake

# Bronze column holding the source message's partition and offset. It is not registered in the catalog.
SOURCE_POSITION = "source_position"
POSITION_FIELD = f"{SOURCE_POSITION} struct<partition_no: bigint, msg_offset: bigint>"

EXPIRY_SCHEMA = f"{OFFSETS_SCHEMA}, broker_day date, expired_rows bigint"


def bronze_table(topic: str) -> str:
    return f"bronze_{topic}"


def get_expiry_table_name(version: str) -> str:
    """Return the name of the table that summarizes all expired rows for a bronze table version."""
    return f"{version}_expired"


@dataclass(frozen=True)
class BronzeTable:
    """The current version of a topic's bronze table."""

    lake: Lake
    topic: str

    @property
    def version(self) -> str:
        return self.lake.current_version(bronze_table(self.topic))

    def read(self, schema: str | None = BRONZE_SCHEMA) -> DataFrame:
        return self.lake.read(self.version, schema)

    def was_read_by(self, reader: str, file_name: Column) -> Column:
        """Check whether a file was compacted from rows that the stream `reader` consumed in an earlier version."""
        write_id = self.lake.note_of(self.version).get("read_by", {}).get(reader)
        return file_name.contains(write_id) if write_id else F.lit(False)

    def stream(self, reader: str) -> DataFrame:
        """Stream rows for `reader`, pruning files of already consumed rows without opening them."""
        # A restart looks up its last batch, which may be in an earlier version. Partition discovery would reject that.
        df = self.lake.stream(
            self.version, BRONZE_SCHEMA, {"recursiveFileLookup": "true"}
        )
        return df.filter(
            ~self.was_read_by(reader, F.col("_metadata.file_name"))
        ).select(*df.columns)

    def expired(self) -> DataFrame:
        """Return the number of expired rows and the offset after the last, per partition, day and maintenance run."""
        table = get_expiry_table_name(self.version)
        return (
            self.lake.read(table, EXPIRY_SCHEMA)
            if self.lake.exists(table)
            else empty_table(self.lake.spark, EXPIRY_SCHEMA)
        )
