"""Run a streaming job on a live stream or on replayed archive data."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.sources.inputs import SCHEMAS, read_input
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import scratch_path

BATCHES_BEFORE_RESTART = 2
BATCHES_AFTER_RESTART = 1
MIN_ROWS_PER_FILE = 2_000


class StreamJob(ABC):
    """Base class for jobs that update tables from a stream with the ``source`` input's schema."""

    source = "order_messages"
    time_column = "produced_at"

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. A failed batch is retried with the same id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def read_inbox(
        self, spark: SparkSession, input_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the Parquet files arriving in ``input_dir`` as a stream."""
        reader = spark.readStream.schema(SCHEMAS[self.source])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)

    def writer(self, stream: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer for this job. The caller sets a trigger and starts it."""
        return stream.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).foreachBatch(self.apply)

    def catch_up(self, stream: DataFrame, checkpoint_dir: str) -> None:
        """Process all data that has arrived since the checkpoint, then stop."""
        self.writer(stream, checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()


def replay(spark: SparkSession, job: StreamJob, data_dir: str) -> DataFrame:
    """Replay all archived input through a new job and return its result.

    The archive is split by time into two parts, which are written to the input directory in turn.
    The job processes each part and stops, so the second run resumes from the checkpoint.
    """
    archive = read_input(spark, data_dir, job.source)
    event_time = F.col(job.time_column)
    input_dir = scratch_path(spark, "inbox")
    checkpoint_dir = scratch_path(spark, "stream-checkpoint")
    batch_count = BATCHES_BEFORE_RESTART + BATCHES_AFTER_RESTART
    min_ts, max_ts, row_count = archive.agg(
        F.min(event_time), F.max(event_time), F.count("*")
    ).first()
    in_first_run = F.lit(True)
    if row_count:
        in_first_run = event_time <= timestamp_ntz_literal(
            min_ts + (max_ts - min_ts) * BATCHES_BEFORE_RESTART / batch_count
        )
    task_count = batch_count * spark.sparkContext.defaultParallelism
    rows_per_file = max(MIN_ROWS_PER_FILE, row_count // task_count)

    total_file_count = 0
    for run_filter, run_batch_count in (
        (in_first_run, BATCHES_BEFORE_RESTART),
        (~in_first_run, BATCHES_AFTER_RESTART),
    ):
        writer = archive.filter(run_filter).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.mode("append").parquet(input_dir)
        new_file_count = (
            len(Folder(spark, input_dir).find("*.parquet")) - total_file_count
        )
        total_file_count += new_file_count
        job.catch_up(
            job.read_inbox(
                spark, input_dir, math.ceil(new_file_count / run_batch_count)
            ),
            checkpoint_dir,
        )
    return job.result()
