"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from foliotrail.sources.scratch import scratch_scope

MAINTENANCE_INTERVAL_BATCHES = 32


def drain(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame], None],
    run_maintenance: Callable[[], None] | None = None,
    maintenance_interval: int = MAINTENANCE_INTERVAL_BATCHES,
) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop.

    Intermediate results are deleted after each micro-batch. If provided, ``run_maintenance`` is called after
    every ``maintenance_interval`` batches.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)
            if run_maintenance and (batch_id + 1) % maintenance_interval == 0:
                run_maintenance()

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
