"""Shared streaming helpers: query startup, idempotent batch processing and deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.sources.state import BatchStore

# These jobs accept arbitrarily late data, so none sets a watermark. State is therefore unbounded and is kept
# in RocksDB rather than on the heap. These defaults apply unless the session overrides them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ApplyBatch = Callable[[BatchStore, DataFrame, int], None]


def start(
    stream: DataFrame,
    output: str,
    process_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream`` to ``process_batch``, which must commit it to the store at ``output``.

    For an aggregation, a batch contains the updated rows, and ``process_batch`` must evaluate it exactly once.
    With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped; otherwise it stops after
    processing all available data. Restarting with the same ``output`` resumes from the checkpoint, and a
    replayed batch is skipped if it was already committed.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch_df.sparkSession, output)
        if batch_id > store.last_batch:
            process_batch(store, batch_df, batch_id)
        else:
            # A skipped batch must still be evaluated, or upstream stateful operators would lose its updates.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/_stream")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch_once)
    )
    conf = stream.sparkSession.conf
    temp_settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if conf.get(key, None) is None
    }
    try:
        for key, value in temp_settings.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key in temp_settings:
            conf.unset(key)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``, a timestamp that is constant within a micro-batch and stable across replays."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_new_in_batch() -> Column:
    """Return an aggregate that is true if all of an updated group's rows arrived in the current batch."""
    return F.min("batch_time") == F.max("batch_time")


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated record does not cause task skew.
    """
    flagged_df = (
        with_batch_time(stream).groupBy(*columns).agg(is_new_in_batch().alias("is_new"))
    )
    return flagged_df.where("is_new").drop("is_new")
