"""File stream sources for the raw tables, and utilities shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parcelproof.functions import derive, literal, project, week_start
from parcelproof.session import session_conf
from parcelproof.sources.files import create_file_stream_reader
from parcelproof.sources.schemas import EVENT_TIME_COLUMNS, ddl
from parcelproof.sources.tables import Layout, Step, StoredTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# State is never evicted, so it must be stored on disk rather than on the heap.
_ROCKSDB_CONFIG = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feeds:
    """Streaming sources for the Parquet files arriving in ``<landing>/<raw table>``.

    ``interval`` is the trigger interval, such as "5 minutes". If it is unset, a job processes all
    available files and stops.
    """

    spark: SparkSession
    landing: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, table: str) -> DataFrame:
        reader = create_file_stream_reader(self.spark).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.schema(ddl(table)).parquet(f"{self.landing}/{table}")

    def read_together(self, tables: Sequence[str]) -> DataFrame:
        """Union feeds into a stream with ``feed``, ``week`` and a struct named after each feed."""
        tagged_streams = (
            project(
                self.read(table),
                feed=literal(table),
                week=week_start(f"DATE({EVENT_TIME_COLUMNS[table]})"),
                **{table: "struct(*)"},
            )
            for table in tables
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        )

    def start(self, writer: DataStreamWriter, location: str) -> StreamingQuery:
        """Start the query that writes the table at ``location``, resuming from any checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        configured_provider = self.spark.conf.get(_STATE_STORE, None)
        with session_conf(self.spark, {} if configured_provider else _ROCKSDB_CONFIG):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{location}/_progress"
            )


class ArrivalLog:
    """Append-only log of a job's ``Feeds.read_together`` rows, partitioned by feed and week."""

    def __init__(self, spark: SparkSession, location: str):
        layout = Layout(partition_by=["feed", "week"])
        self._table = StoredTable(spark, f"{location}/_arrivals", layout)

    def add(self, batch_df: DataFrame, step: Step) -> None:
        """Append a micro-batch with its ``batch_id``, skipping batches already committed."""
        tagged_df = derive(batch_df, batch_id=f"{step.number}L")
        self._table.append(tagged_df.hint("rebalance", "feed", "week"), step)

    def rows(self, table: str, predicate: str = "true") -> DataFrame:
        """Read one feed, filtered on ``week`` and ``batch_id``. Non-matching weeks are pruned."""
        return select_feed_rows(self._table.read().filter(predicate), table)


def select_feed_rows(combined_df: DataFrame, table: str) -> DataFrame:
    return combined_df.filter(f"feed = {literal(table)}").selectExpr(f"{table}.*")


def batch_step(batch_id: int) -> Step:
    return Step("stream batch", batch_id)
