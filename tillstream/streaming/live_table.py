"""Base class for tables maintained by streaming queries over the topics."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.lake import Lake
from tillstream.sources.log import MessageLog, Subscription
from tillstream.streaming.runner import DRAIN_TRIGGER, await_all


class LiveTable(ABC):
    """A table maintained by a streaming query. Its checkpoint and data are stored in the lake under `name`."""

    name: str
    topics: Sequence[str] | None

    def __init__(self, lake: Lake):
        self.lake = lake
        self.checkpoint = lake.checkpoint(self.name)

    @abstractmethod
    def start(
        self, log: MessageLog, trigger: str = DRAIN_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, or from the earliest offsets on the first run."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def catch_up(self, log: MessageLog) -> DataFrame:
        """Process all new messages, stop the queries, and return the result."""
        await_all(self.start(log, DRAIN_TRIGGER))
        return self.read()

    def _messages(self, log: MessageLog) -> DataFrame:
        return log.stream(Subscription(self.topics), self.checkpoint)
