"""A date-partitioned cleaned table that supports late-arriving records.

Each date is subpartitioned by delivery: ``violation_date=2025-03-05/delivery=<name>``.
Loading a delivery overwrites only its own partitions, so loads are idempotent and never need to
read or rewrite the rest of the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.features import time_feature
from kerbside.schema import CLEANED_SCHEMA, FIELDS


def load_delivery(violations: DataFrame, path: str, delivery_id: str) -> None:
    """Write cleaned violations, partitioned by date and this delivery's unique ``delivery_id``."""
    (
        violations.select(*FIELDS, time_feature("violation_date"))
        .withColumn("delivery", F.lit(delivery_id))
        # Unlike repartition, rebalance splits skewed partitions and coalesces small ones.
        .hint("rebalance", "violation_date")
        .write.partitionBy("violation_date", "delivery")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )


def read_day_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table. Filters on ``violation_date`` and ``delivery`` use partition pruning."""
    return spark.read.schema(
        f"{CLEANED_SCHEMA}, violation_date date, delivery string"
    ).parquet(path)
