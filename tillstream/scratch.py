"""Intermediate tables, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage, outlives any executor and tells the optimizer its true size, so that Spark
broadcasts it only if it really is small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstream.storage import ManagedFolders


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Requires a checkpoint directory except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillstream-{sc.applicationId}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory. Like a checkpoint, it is retained because lazy DataFrames may still read it."""
    root = get_shared_root(spark)
    return ManagedFolders(spark, root).make_unique(f"{root}/{label}-")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new, empty directory and delete it on exit."""
    root = get_shared_root(spark)
    storage = ManagedFolders(spark, root)
    folder = storage.make_unique(f"{root}/{label}-")
    try:
        yield folder
    finally:
        storage.discard(folder)


def materialize(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write `df` as Parquet under `folder` (default: a new scratch directory) and read it back."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
