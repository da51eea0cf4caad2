"""Random order over all documents, written as shards: a two-pass external shuffle.

The first pass scatters records uniformly over buckets small enough for one task's memory, by
seeded hashes of their ids. The second pass brings each bucket's records into a random order with a
Fisher-Yates shuffle and writes them. Every bucket belongs to one shard, and a shard is the
concatenation of its buckets, so no task ever holds more than a bucket.

The shard of a record depends only on its id and the number of shards: it is the shard with the
highest hash of (id, shard). One shard more therefore takes its records evenly from all others and
moves nothing else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED = 17


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is the highest."""
    ranked = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("h"), F.lit(s).alias("s")) for s in range(shards)]
    return (F.greatest(*ranked) if shards > 1 else ranked[0])["s"]


def written_schema(docs: DataFrame) -> T.StructType:
    """The columns of the written shards."""
    return T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])


def _shuffle_bucket(seed: int):
    """Fisher-Yates over one bucket. The records are first put in the order of their hash, so that a
    repeated task gives the same result whatever order they arrive in."""

    def shuffled(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        order = np.argsort(table["_tie"].to_numpy(), kind="stable")
        bucket = int(table["_bucket"][0].as_py())
        np.random.default_rng([seed, bucket]).shuffle(order)  # numpy's shuffle is Fisher-Yates
        slot = pa.array(np.arange(len(order)) + int(table["_before"][0].as_py()), pa.int64())
        return table.take(pa.array(order)).drop_columns(["_tie", "_bucket", "_before"]).append_column("slot", slot)

    return shuffled


def write_shuffled_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = SEED, id_col: str = "doc_id",
                          text_col: str = "text", bucket_bytes: int = 16 << 20) -> None:
    """Write all rows of ``docs`` to ``path`` as folders ``shard=0`` ..., each in random order.

    Added columns: ``shard`` and ``slot``, the record's place in its shard, without gaps from 0.
    ``bucket_bytes`` is the size aimed at for a bucket's texts. Rows with a NULL id or repeated ids
    are written like any other, all copies of an id to the same shard; an empty table gives a folder
    without shards. The input must not have columns named shard or slot.
    """
    spark = docs.sparkSession
    if clash := {"shard", "slot"} & {c.lower() for c in docs.columns}:
        raise ValueError(f"rename the input's columns {sorted(clash)}")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    per_shard = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // bucket_bytes) // shards + 1
    key = F.col(id_col)
    bucket = F.col("shard") * per_shard + F.pmod(F.xxhash64(F.lit(seed + 1), key, text_col), F.lit(per_shard))
    placed = docs.withColumn("shard", shard_of(key, shards, seed)).withColumn("_bucket", bucket)
    # One row per bucket: how many records its shard has before it.
    before = (placed.groupBy("shard", "_bucket").count()
              .select("_bucket", F.coalesce(F.sum("count").over(
                  Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("_before")))
    (placed.withColumn("_tie", F.xxhash64(key, text_col)).join(before, "_bucket")
     .select(*docs.columns, "shard", "_tie", "_bucket", "_before")
     .groupBy("_bucket").applyInArrow(_shuffle_bucket(seed), written_schema(docs))
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
