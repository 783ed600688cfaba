"""Sort rows for large output files without holding a whole file's uncompressed rows in one task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

FILE = "_file"

PRESERVE_ORDER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}
"""Session settings that prevent a partitioned write from re-sorting its rows."""


def sort_into_file_partitions(
    df: DataFrame, order: Sequence[str], num_files: int, tasks: int
) -> DataFrame:
    """Return one partition per ``_file`` value in ``range(num_files)``, sorted by ``order``.

    Rows are range-partitioned across ``tasks`` tasks, sorted and compressed into short runs. Each file's task only
    orders those runs and decompresses them one at a time, so its memory use is close to the output file size.
    """

    def compress_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id in pc.unique(batch[FILE]):
                run = batch.filter(pc.equal(batch[FILE], file_id))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
                ) as writer:
                    writer.write_batch(run)
                yield pa.record_batch(
                    [pa.repeat(file_id, 1), pa.array([sink.getvalue().to_pybytes()])],
                    [FILE, "run"],
                )

    def decompress_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch["run"]:
                yield from pa.ipc.open_stream(run.as_py())

    sorted_ranges = df.repartitionByRange(tasks, FILE, *order).sortWithinPartitions(
        FILE, *order
    )
    runs = sorted_ranges.mapInArrow(
        compress_runs, f"{FILE} int, run binary"
    ).withColumn("place", monotonically_increasing_id())
    sorted_runs = runs.repartitionById(num_files, col(FILE)).sortWithinPartitions(
        "place"
    )
    return sorted_runs.select("run").mapInArrow(decompress_runs, df.schema).drop(FILE)
