"""Live confusion counts and metrics of binary models as their scores arrive.

Retried writes repeat a whole row, so rows are deduplicated on ``score_id``; scores that
are NULL or NaN are left out, and a score at or above the threshold predicts popular.
The running counts per model are a streaming aggregate; every micro-batch replaces the
metrics table with the current counts and the metrics computed from them, so readers
always see one consistent table.

Deduplicating on an id with no event time keeps one state entry per id seen. On large
streams, run the session with the RocksDB state store provider so that state lives on
local disk and in the checkpoint rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators import metrics as M


def run_model_metrics_stream(scores: DataFrame, out_dir: str, threshold: float = 0.5) -> None:
    """Keep ``out_dir``/metrics up to date with tn, fp, fn, tp and the metrics per config_id."""
    clean = scores.dropDuplicates(["score_id"]).filter(F.col("score").isNotNull() & ~F.isnan("score"))
    counts = M.confusion_counts(clean, ["config_id"], "popular", F.col("score") >= F.lit(float(threshold)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        M.with_binary_metrics(batch).write.mode("overwrite").parquet(f"{out_dir}/metrics")

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
