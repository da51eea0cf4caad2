"""Reading the text tables and storing intermediate results in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.session import work_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name no other run uses, below the shared folder of ``spark.checkpoint.dir``."""
    return work_folder(spark, f"llm/{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps reread files that every executor can reach
    instead of computing it again, also after an executor is lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_of(id_col: str, buckets: int):
    """CRC32 of the id written as text, modulo ``buckets``: a fixed split into folds."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(buckets))
