"""Per-applicant payment-behaviour totals maintained over an instalment stream.

Files of instalment rows arrive in a landing folder. A Structured Streaming query aggregates them
per applicant with Spark's fault-tolerant state store; progress (source offsets and state) lives
in a checkpoint folder, so after a stop the query resumes exactly where it left off, neither
losing nor double-counting rows. In update mode each micro-batch writes only the applicants whose
totals changed, into its own folder named by batch id and committed by a marker file; readers take,
per applicant, the row of the newest committed batch.

All the totals are sums, counts and maxima, so they do not depend on how rows are split into
batches or in which order batches arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.stages import _fs, list_names
from tallyframe.sources.tables import CREDIT_SCHEMAS, as_declared

KEY = "SK_ID_CURR"


def payment_totals(rows: DataFrame) -> DataFrame:
    """rows, late_payments, paid_over_sum (0 if none) and max_days_late per applicant."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    over = F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(late > 0).cast("long").alias("late_payments"),
        F.coalesce(F.sum(over), F.lit(0.0)).alias("paid_over_sum"),
        F.max(late).alias("max_days_late"),
    )


def _writer(output: str):
    """foreachBatch sink: each micro-batch's changed totals go to a fresh attempt folder, committed by
    an empty marker file; a batch replayed after a failure finds its marker and is skipped."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{output}/batch={batch_id:012d}"
        if any(n.startswith("_committed__") for n in list_names(spark, folder)):
            return
        attempt = uuid.uuid4().hex[:12]
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(f"{folder}/{attempt}")
        fs, marker = _fs(spark, f"{folder}/_committed__{attempt}")
        fs.create(marker, False).close()

    return write_batch


def run_stream_rollup(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file available in `source` now, then stop (restartable from `checkpoint`)."""
    reader = spark.readStream.schema(CREDIT_SCHEMAS["installments_payments"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = as_declared(reader.parquet(source), CREDIT_SCHEMAS["installments_payments"]).where(F.col(KEY).isNotNull())
    query = (
        payment_totals(rows)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_writer(output))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals: per applicant, the row from the newest committed micro-batch that changed it."""
    paths = []
    for name in list_names(spark, output):
        if not name.startswith("batch="):
            continue
        for m in list_names(spark, f"{output}/{name}"):
            if m.startswith("_committed__"):
                paths.append(f"{output}/{name}/{m.split('__', 1)[1]}")
    if not paths:
        return spark.createDataFrame([], "SK_ID_CURR bigint, rows bigint, late_payments bigint, paid_over_sum double, max_days_late double")
    updates = spark.read.parquet(*paths)
    newest = updates.groupBy(KEY).agg(F.max_by(F.struct("rows", "late_payments", "paid_over_sum", "max_days_late"), "_batch").alias("_t"))
    return newest.select(KEY, "_t.*")


def installments_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the installments_payments table of `data_dir` through the rollup and return the totals.

    Checkpoint and outputs live under the shared folder, keyed by the source path, so running the
    job again continues from its checkpoint: files already processed are not counted twice.
    """
    import hashlib

    from tallyframe.sources.stages import shared_dir
    from tallyframe.sources.tables import table_path

    path = table_path(data_dir, "installments_payments")
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        source, glob = path, None
    else:
        source, glob = data_dir, path.rsplit("/", 1)[1]
    base = f"{shared_dir(spark)}/tallyframe_streams/installments_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    run_stream_rollup(spark, source, f"{base}/checkpoint", f"{base}/totals", glob)
    return latest_totals(spark, f"{base}/totals")
