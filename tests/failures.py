"""Fault injection helpers for testing job recovery."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame


def delete_last_commit(checkpoint_dir: str) -> None:
    """Simulate a crash between writing and committing the last micro-batch, so that the stream replays it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def with_task_retry(df: DataFrame) -> DataFrame:
    """Make each task fail once after emitting its last row, then reverse the rows of each batch on retry."""

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise OSError("executor lost")
        yield from (batch[::-1] for batch in batches)

    return df.mapInArrow(fail_first_attempt, df.schema)
