"""Access to the reporting warehouse through any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillstream.session import run_concurrently
from tillstream.storage import Storage


@dataclass(frozen=True)
class Warehouse:
    """A data source format and its connection options. Credentials are supplied by the caller and never persisted.

    With a `path` option, tables are directories under that path. Otherwise the table name is passed as the
    `dbtable` option, as JDBC and the common warehouse connectors expect.
    """

    spark: SparkSession
    target_format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "Warehouse":
        return cls(spark, "parquet", {"path": path})

    def _table_options(self, table: str) -> dict[str, str]:
        if "path" in self.options:
            return {**self.options, "path": f"{self.options['path']}/{table}"}
        return {**self.options, "dbtable": table}

    def read(self, table: str) -> DataFrame:
        return (
            self.spark.read.format(self.target_format)
            .options(**self._table_options(table))
            .load()
        )

    def has_table(self, table: str) -> bool:
        if path := self._table_options(table).get("path"):
            return Storage(self.spark, path).exists(path)
        try:
            return bool(self.read(table).columns)
        except (PySparkException, Py4JJavaError):
            # Connectors have no common exception for a missing table. Any other error will resurface on write.
            return False

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        df.write.format(self.target_format).options(**self._table_options(table)).mode(
            mode
        ).save()

    def export(
        self, tables: Mapping[str, DataFrame], mode: str = "errorifexists"
    ) -> None:
        """Export tables unchanged. By default, fail before writing if any exist; `overwrite` mode replaces them."""
        if mode in ("error", "errorifexists") and (
            existing_table := next(filter(self.has_table, tables), None)
        ):
            raise AnalysisException(
                f"the warehouse table {existing_table} already exists"
            )
        run_concurrently(
            self.spark,
            *(partial(self.write, df, table, mode) for table, df in tables.items()),
        )
