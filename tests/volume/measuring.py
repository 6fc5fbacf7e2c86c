"""Helpers for generating synthetic wide rows and measuring shuffle size."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.runtime.scratch import materialise

# Minimum shuffle size of one wide row.
ROW_BYTES = 256


def make_wide_df(spark: SparkSession, num_rows: int, *column_exprs: str) -> DataFrame:
    """Return a materialised DataFrame with a string ``id`` and a pseudorandom hex ``payload``."""
    payload_expr = "sha2(string(id), 512) || sha2(string(-id - 1), 512) AS payload"
    return materialise(
        spark.range(num_rows).selectExpr(
            *column_exprs, payload_expr, "string(id) AS id"
        )
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle bytes written by its plan."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = (
            node.metrics().apply("shuffleBytesWritten")
            if node.nodeName() == "Exchange"
            else None
        )
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        return (metric.value() if metric else 0) + sum(map(sum_shuffle_bytes, children))

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
