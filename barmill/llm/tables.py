"""Read the corpus tables.

documents       doc_id, text, lang, source, n_chars
pages           page_id, url, html
conversations   conv_id, turn, role, text
embeddings      vec_id, embedding, label
"""

from pyspark.sql import DataFrame, SparkSession

from barmill.sources.files import size_in_bytes
from barmill.sources.tables import table_path

_BYTES_PER_TASK = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, repartitioning a single small file that would otherwise use one core."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    size_bytes = size_in_bytes(spark, path)
    if (
        2 * _BYTES_PER_TASK <= size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(
            min(size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
        )
    return df
