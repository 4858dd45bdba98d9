"""A data lake directory of named tables and the checkpoints of the streams that write to them."""

import json
import posixpath
import re
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.operators.relational import empty_table
from tillstream.scratch import create_scratch_dir
from tillstream.sources.batch_tables import BatchTable, HistoryTable, KeyedTable
from tillstream.storage import ManagedFolders, Storage

# Plain file formats. Any other format, such as `delta`, is assumed to manage its own schema and file listing.
PLAIN_FORMATS = ("parquet", "orc")
METADATA_FILE = "_note.json"

_REGISTRATION_LOCK = threading.Lock()


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream existing and newly added rows from `path`, which may be a directory or a single file."""
    if Storage(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**(options or {}))
        .load(path)
    )


def append_segment(df: DataFrame, path: str) -> None:
    """Atomically append `df` as a new Parquet directory under `path`. Safe for concurrent writers."""
    ManagedFolders(df.sparkSession, path).write_once(
        f"{path}/segment-{uuid.uuid4().hex}", df.write.parquet
    )


def read_segments(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def write_empty_partition(
    spark: SparkSession, path: str, partition_spec: Mapping[str, object]
) -> None:
    """Truncate an existing partition of a file-based table. Dynamic overwrite skips partitions with no new rows."""
    to_dir_name = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    )
    dir_names = (
        to_dir_name(column, None if value is None else str(value))
        for column, value in partition_spec.items()
    )
    partition_path = "/".join([path, *dir_names])
    if Storage(spark, path).exists(partition_path):
        # Writing an empty DataFrame leaves an empty file behind unless the write is partitioned.
        writer = (
            empty_table(spark, "line string, part int")
            .write.partitionBy("part")
            .mode("overwrite")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(
            partition_path
        )


@dataclass(frozen=True)
class Lake:
    """Tables stored in a columnar file format under `root`. Checkpoints default to `<root>/_checkpoints`.

    Bronze and silver tables are registered in the catalog under `database`, unless it is None. New stateful streams
    use `state_partitions` state store partitions, defaulting to the session's shuffle partition count.
    """

    spark: SparkSession
    root: str
    checkpoint_root: str | None = None
    file_format: str = "parquet"
    database: str | None = "default"
    state_partitions: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Lake":
        """Create an empty lake in the cluster's shared scratch space. It never registers tables in a shared catalog."""
        is_private = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        return cls(
            spark,
            create_scratch_dir(spark, label),
            database="spark_catalog.default" if is_private else None,
        )

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.checkpoint_root or self.path('_checkpoints')}/{stream_name}"

    def exists(self, table: str) -> bool:
        return Storage(self.spark, self.root).exists(self.path(table))

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a snapshot of the committed rows. If `schema` is omitted, the schemas of all appends are merged."""
        reader = self.spark.read.format(self.file_format)
        if self.file_format in PLAIN_FORMATS:
            reader = (
                reader.schema(schema)
                if schema
                else reader.option("mergeSchema", "true")
            )
        return reader.load(self.path(table))

    def stream(
        self, table: str, schema: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        if self.file_format in PLAIN_FORMATS:
            return stream_files(
                self.spark, self.path(table), schema, self.file_format, options
            )
        return self.spark.readStream.format(self.file_format).load(self.path(table))

    def _version_number(self, table: str) -> int:
        versions = Storage(self.spark, self.root).names_in(
            self.path(f"_versions/{table}")
        )
        return max(
            (int(version.rpartition("_v")[2]) for version in versions), default=0
        )

    def current_version(self, table: str) -> str:
        """Return the table's current physical name, which changes whenever the table is rewritten."""
        number = self._version_number(table)
        return f"{table}_v{number}" if number else table

    def next_version(self, table: str) -> str:
        """Return the version name for the table's next rewrite, skipping any left by aborted rewrites."""
        versions = (
            f"{table}_v{number}" for number in count(self._version_number(table) + 1)
        )
        return next(version for version in versions if not self.exists(version))

    def write_note(self, version: str, metadata: Mapping[str, object]) -> None:
        """Store the metadata that streams need about a new version alongside its data files."""
        Storage(self.spark, self.root).write_file(
            self.path(f"{version}/{METADATA_FILE}"), json.dumps(metadata).encode()
        )

    def note_of(self, version: str) -> dict:
        storage = Storage(self.spark, self.root)
        path = self.path(f"{version}/{METADATA_FILE}")
        return json.loads(storage.read_file(path)) if storage.exists(path) else {}

    def switch_to(self, table: str, version: str) -> None:
        """Atomically promote a version from `next_version` to current. Older versions are retained."""
        Storage(self.spark, self.root).make_folder(
            self.path(f"_versions/{table}/{version}")
        )

    def register(self, table: str, schema: StructType | None = None) -> None:
        """Register an external table in the catalog, inferring the schema from its files if `schema` is omitted.

        Re-registering adds new columns, points to the current version and refreshes Spark's cached file listing.
        Raises ValueError if the name belongs to a managed table or a view.
        """
        if self.database is None:
            return
        catalog = self.spark.catalog
        version = self.current_version(table)
        name = f"{self.database}.{re.sub('[^A-Za-z0-9]', '_', table)}"
        fields = {field.name: field for field in schema or self.read(version).schema}
        description = f"tillstream table at {self.path(version)}"
        with _REGISTRATION_LOCK:
            if catalog.tableExists(name):
                existing_table = catalog.getTable(name)
                if existing_table.tableType != "EXTERNAL":
                    raise ValueError(f"{name} is taken; give the lake another database")
                if existing_table.description == description:
                    existing_fields = {
                        field.name: field for field in self.spark.table(name).schema
                    }
                    if (
                        fields.keys() <= existing_fields.keys()
                        or self.file_format not in PLAIN_FORMATS
                    ):
                        catalog.refreshTable(name)
                        return
                    fields = existing_fields | fields
                # Dropping an external table removes only the catalog entry, not the data files.
                self.spark.sql(f"DROP TABLE {name}")
            Storage(self.spark, self.root).make_folder(self.path(version))
            catalog.createTable(
                name,
                self.path(version),
                self.file_format,
                StructType([*fields.values()]),
                description,
            )
            catalog.refreshTable(name)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.save(self.path(table), self.file_format, "append")

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite the table with `df` and return the stored table."""
        df.write.save(self.path(table), self.file_format, "overwrite")
        return self.read(table, df.schema)

    def replace_partitions(
        self,
        df: DataFrame,
        table: str,
        column: str,
        truncate_values: Iterable[object] = (),
    ) -> DataFrame:
        """Overwrite the partitions present in `df`, truncate those in `truncate_values`, and return the table.

        The rebalance hint reduces small files and splits skewed partitions across tasks.
        """
        writer = df.hint("rebalance", column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path(table), self.file_format, "overwrite", [column])
        for value in truncate_values:
            if self.file_format in PLAIN_FORMATS:
                write_empty_partition(self.spark, self.path(table), {column: value})
            elif self.file_format == "delta":
                writer = df.limit(0).write.option(
                    "replaceWhere", f"{column} = '{value}'"
                )
                writer.save(self.path(table), self.file_format, "overwrite", [column])
            else:
                raise ValueError(
                    f"a partition in the format {self.file_format} cannot be replaced by no rows"
                )
        return self.read(table, df.schema).select(*df.columns)

    def history_table(
        self, table: str, schema: str, bucket: Column | None = None
    ) -> HistoryTable:
        return HistoryTable(self.spark, self.path(table), schema, bucket)

    def batch_table(self, table: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, self.path(table), schema)

    def keyed_table(
        self, table: str, schema: str, key_columns: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(table), schema, key_columns)
