"""Estimate a DataFrame's input size from the file sizes that Spark has already listed.

Some optimizations only benefit large inputs, such as splitting skewed groups or materialising a
reused result. Skipping them for small inputs keeps micro-batches fast and does not affect results.
"""

from pyspark.sql import DataFrame

_MAX_SMALL_BYTES = 32 * 2**20
_MAX_SMALL_JOB_TASKS = 16

# Spark reports at least this many bytes for an input of unknown size.
UNKNOWN_BYTES = 2**62


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size of the DataFrame's largest input table without triggering a job."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether every input table is small enough to broadcast in full."""
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_input_bytes(df) <= min(broadcast_threshold, _MAX_SMALL_BYTES)


def compression(df: DataFrame, dense: bool) -> dict[str, str]:
    """Return write options. Large ``dense`` tables use zstd: Snappy cannot compress random ids."""
    return {"compression": "zstd"} if dense and not is_small(df) else {}


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input so that an expensive step does not run in a single task."""
    return df.repartition(get_small_job_parallelism(df)) if is_small(df) else df


def get_small_job_parallelism(df: DataFrame) -> int:
    """Return the number of tasks to use for a small input."""
    return min(df.sparkSession.sparkContext.defaultParallelism, _MAX_SMALL_JOB_TASKS)
