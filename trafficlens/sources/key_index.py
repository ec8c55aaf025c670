"""An index of the serving table's ids, in hash buckets.

Layout: ``<root>/bucket=<n>/batch=<label>/part-*.parquet``. A load looks only
into the buckets of the ids it brings. Every load writes under a label of its
own and ignores what that label holds already, so a load that is repeated
after a failure comes to the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources.archive import write_labelled

LAYOUT = "data_id string, partition int, offset bigint, bucket int, batch string"
#: Enough for a micro-batch of some hundred ids to leave most of a large table unread.
BUCKETS = 1024


class KeyIndex:
    """Ids held by the serving table, each with the topic record that brought it, if one did.

    ``buckets`` can't change once the index is built.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("data_id"), F.lit(self.buckets)).cast("int")

    def build(self, table: DataFrame) -> None:
        """Start with every ``data_id`` of ``table``; building again replaces only these."""
        nothing = F.lit(None)
        self.add(table.select("data_id", nothing.cast("int").alias("partition"), nothing.cast("bigint").alias("offset")), "stored")

    def add(self, keys: DataFrame, label: str) -> None:
        """Add ``keys`` (data_id, partition, offset) as the load named ``label``."""
        rows = keys.select("data_id", "partition", "offset", self._bucket().alias("bucket"))
        write_labelled(rows.repartition("bucket"), self.root, label, ["bucket"])

    def read(self) -> DataFrame:
        return self.spark.read.schema(LAYOUT).parquet(self.root)

    def held(self, ids: DataFrame, label: str) -> DataFrame:
        """The indexed ids in the buckets of ``ids`` (data_id), without those that load ``label`` added."""
        buckets = [row[0] for row in ids.select(self._bucket()).distinct().collect()]
        return self.read().where(F.col("bucket").isin(buckets) & (F.col("batch") != label)).select("data_id")
