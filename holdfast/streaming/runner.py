"""Streaming query runner, with shared sinks and deduplication helpers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from holdfast.settings import STATE_PARTITIONS
from holdfast.sources.table import Table

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
POLL_SECONDS = 1


class StreamFlow(NamedTuple):
    """A streaming DataFrame and its ``foreachBatch`` handler.

    An interrupted batch is replayed on restart, so ``on_batch`` must be idempotent. It must also
    consume the whole batch exactly once, because that is what updates the streaming state.
    """

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]


def run(
    flows: Mapping[str, StreamFlow], folder: str, trigger_interval: str | None = None
) -> None:
    """Run the flows concurrently, each with its own named checkpoint, until all finish or one fails."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, (stream, on_batch) in flows.items():
            writer = (
                stream.writeStream.outputMode("update")
                .foreachBatch(on_batch)
                .trigger(**trigger)
            )
            with _stream_defaults(stream.sparkSession):
                queries.append(
                    writer.start(checkpointLocation=f"{folder}/checkpoints/{name}")
                )
        while not all([query.awaitTermination(POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def build_upsert_flow(
    stream: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    delete_condition: Column | None = None,
) -> StreamFlow:
    """Build a flow that upserts each micro-batch into a table by key."""
    table.create(stream.schema, key_columns)
    return StreamFlow(
        stream, lambda batch_df, _: table.merge(batch_df, delete_condition)
    )


def build_append_flow(stream: DataFrame, table: Table) -> StreamFlow:
    """Build a flow that appends each micro-batch to a table exactly once."""
    table.create(stream.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_label(str(batch_id)):
            batch_df.write.save(format="noop", mode="append")
        else:
            table.append(batch_df, str(batch_id))

    return StreamFlow(stream, append_batch)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the stream by ID. No watermark is used because a duplicate can arrive arbitrarily late."""
    return stream.dropDuplicates([id_column])


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for settings that the session has not configured.

    A query keeps one state store per shuffle partition, and the count is fixed when it first starts.
    ``STATE_PARTITIONS`` sets this count independently of the shuffle partitions used by batch jobs.
    """
    settings = {
        name: value
        for name, value in STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    if n_state_partitions := STATE_PARTITIONS.of(spark):
        settings["spark.sql.shuffle.partitions"] = str(n_state_partitions)
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
