"""Partition sizing for shuffles whose tasks expand their input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlab.operators.joins import estimated_bytes

_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# A deliberately high estimate of the ratio of shuffle size to Parquet size.
_SHUFFLED_PER_STORED_BYTE = 8


def estimate_shuffle_partitions(*tables: DataFrame) -> int:
    """Estimate the partition count for shuffling ``tables`` before a fan-out or multiple steps.

    Adaptive query execution sizes tasks by their input bytes and would overload these. This returns
    twice the count it would choose for the tables, which scales with their size from the number of
    cores up to ``spark.sql.shuffle.partitions``.
    """
    spark = tables[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    shuffle_bytes = _SHUFFLED_PER_STORED_BYTE * sum(map(estimated_bytes, tables))
    target_partitions = shuffle_bytes // parse_bytes(
        spark.conf.get(_TASK_BYTES_SETTING)
    )
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 2 * min(
        max(target_partitions, spark.sparkContext.defaultParallelism), max_partitions
    )
