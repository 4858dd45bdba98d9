"""Readers for a folder of corpus tables, each stored as a Parquet file or folder named `<table>.parquet`."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@dataclass(frozen=True)
class Corpus:
    """Reader for corpus tables, which have at least the columns in `TABLE_SCHEMAS`. Extra columns are also read."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{str(self.folder).rstrip('/')}/{table}.parquet"
        )

    @property
    def documents(self) -> DataFrame:
        return self.read("documents")

    @property
    def labels(self) -> DataFrame:
        return self.read("labels")

    @property
    def benchmark(self) -> DataFrame:
        return self.read("benchmark")

    @property
    def pages(self) -> DataFrame:
        return self.read("pages")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
