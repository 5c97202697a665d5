"""Helpers for streaming into a store and finding the new rows in a micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from listpanel.jobs.expiry import expire
from listpanel.sources.scratch import materialize_with_metric, scratch_scope
from listpanel.sources.store import Draft, Store

KEEP_RELEASES_CONF = "spark.listpanel.keepReleases"


def start_release_stream(
    df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Draft], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Publish a release per micro-batch, after ``process_batch(batch, draft)`` writes its tables.

    The query triggers every ``interval``; without one it processes the available data and stops.
    Spark replays a batch if the query stopped before committing it. Each release records its batch
    ID, so an already published batch is skipped, giving exactly-once output. If the session sets
    ``KEEP_RELEASES_CONF``, older releases are expired after each publish.
    """
    releases_to_keep = store.spark.conf.get(KEEP_RELEASES_CONF, None)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_key = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        draft = Store(spark, store.root).draft()
        if draft.facts.get("batch") == batch_key:
            # Spark commits its own streaming state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            process_batch(batch, draft)
        draft.publish(batch=batch_key)
        if releases_to_keep is not None:
            expire(spark, store.root, int(releases_to_keep))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.option("checkpointLocation", f"{store.root}/checkpoint")
    return (
        writer.trigger(**trigger)
        .outputMode(output_mode)
        .foreachBatch(publish_batch)
        .start()
    )


def materialize_with_partitions(
    df: DataFrame, partition_by: Column
) -> tuple[DataFrame, list[str]]:
    """Materialize ``df`` and return it with its distinct partition values as strings."""
    return materialize_with_metric(df, collect_set(partition_by.cast("string")))


def find_new_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are not in ``stored``, using a null-safe anti join."""
    return df.join(
        stored, [df[c].eqNullSafe(stored[c]) for c in df.columns], "left_anti"
    )
