"""Session settings for running the jobs at scale.

The jobs rely on adaptive query execution to size shuffles at run time: a
generous initial partition count is coalesced down to partitions of
``advisory_bytes``, skewed join partitions are split, and small join sides
found at run time become broadcasts. ``scale_settings`` derives the initial
partition count from the input size, so each shuffle partition fits in an
executor's memory at the target data size.
"""

from __future__ import annotations

import math

MB = 1024 * 1024
# Every map task writes a block per shuffle partition; beyond this number the
# blocks get so small that fetching them costs more than larger partitions.
MOST_PARTITIONS = 50_000
# State stores of a stream: its keys are days, windows or districts, and their
# number can't change later.
STREAM_PARTITIONS = 32


def stream_settings() -> dict[str, str]:
    """Spark settings for a session that runs the streaming aggregates."""
    return {"spark.sql.shuffle.partitions": str(STREAM_PARTITIONS)}


def scale_settings(
    input_bytes: int,
    total_cores: int,
    advisory_bytes: int = 256 * MB,
    max_partition_bytes: int = 256 * MB,
    broadcast_bytes: int = 64 * MB,
) -> dict[str, str]:
    """Spark settings for reading ``input_bytes`` on ``total_cores`` cores.

    Initial shuffle partitions: enough for partitions of ``advisory_bytes``
    over the whole input, and at least three waves of tasks across the
    cores; adaptive execution coalesces them when the data turns out smaller.
    """
    partitions = min(MOST_PARTITIONS, max(3 * total_cores, math.ceil(input_bytes / advisory_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(advisory_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
