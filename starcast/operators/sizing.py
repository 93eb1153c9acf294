"""Partitioning and broadcast heuristics based on Spark's size estimates. None affects results."""

from pyspark.sql import DataFrame, SparkSession

# Below this size, a single task is faster than a shuffle.
MIN_REPARTITION_BYTES = 512 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def cache_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory for caching across all executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at the core count if ``df`` is broadcastable."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if cores < shuffle_partitions and is_broadcastable(df)
        else shuffle_partitions
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a table with fewer input files than cores, ahead of expensive per-row work.

    Very small tables, and those large enough to give every core a full split, are left unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_repartition_bytes = cores * spark._jconf.filesMaxPartitionBytes()
    is_midsized = (
        MIN_REPARTITION_BYTES < estimate_size_bytes(df) < max_repartition_bytes
    )
    return df.repartition(cores) if is_midsized and len(df.inputFiles()) < cores else df
