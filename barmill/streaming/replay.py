"""Replay stored tables through a streaming job to backfill its output or test it on real data."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.times import from_micros, to_micros
from barmill.session import session_settings
from barmill.sources.scratch import create_scratch_dir
from barmill.sources.tables import load
from barmill.streaming.jobs import StreamJob, read_file_stream

ARRIVAL_TIME_COLUMNS = {
    "trades": "reported_at",
    "intraday_bars": "datetime",
    "vendor_bars": "run_date",
}
"""The arrival time column for each table."""

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job_factory: Callable[..., StreamJob],
    num_batches: int = 3,
) -> DataFrame:
    """Replay entire tables as batches of files, split by arrival time, and return the job's final result.

    ``job_factory`` takes one stream per table and a ``root`` keyword argument. The job is restarted for each
    batch, so every batch after the first resumes from a checkpoint.
    """
    sources = {table: load(spark, data_dir, table) for table in tables}
    input_dirs = {table: create_scratch_dir(spark, "inbox") for table in tables}
    job = job_factory(
        *(read_file_stream(spark, input_dirs[table], table) for table in tables),
        root=create_scratch_dir(spark, "stream"),
    )

    time_exprs = {
        table: f"CAST({ARRIVAL_TIME_COLUMNS[table]} AS TIMESTAMP_NTZ)"
        for table in tables
    }
    arrival_times = reduce(
        DataFrame.union,
        (
            df.selectExpr(f"{time_exprs[table]} AS time")
            for table, df in sources.items()
        ),
    )
    min_time, max_time = arrival_times.selectExpr(
        *(f"coalesce({to_micros(agg)}, 0)" for agg in ("min(time)", "max(time)"))
    ).first()
    bounds = [
        from_micros(f"{min_time + (max_time + 1 - min_time) * batch // num_batches}L")
        for batch in range(num_batches + 1)
    ]
    # State store partitions are never coalesced, so default to one per core unless the session sets a count.
    num_partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    for batch in range(num_batches):
        for table, df in sources.items():
            batch_filter = f"{time_exprs[table]} >= {bounds[batch]} AND {time_exprs[table]} < {bounds[batch + 1]}"
            df.filter(batch_filter).write.parquet(
                f"{input_dirs[table]}/delivery-{batch}"
            )
        with session_settings(spark, {_SHUFFLE_PARTITIONS_SETTING: num_partitions}):
            job.catch_up()
    return job.result()
