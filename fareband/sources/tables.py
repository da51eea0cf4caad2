"""Reading the input tables and storing stage outputs.

Inputs are Parquet (or CSV read as text) with declared schemas. Stage outputs go to a
:class:`TableStore`, which publishes all tables of one run together: each run writes under its own
folder and becomes visible only when its commit marker is created, so a reader never sees a mix of
two runs and a run stopped part-way leaves the previous outputs in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareband.functions import columns as C
from fareband.sources import schema as S

# Text that stands for a missing value, exactly as written.
MISSING_TEXT = ["", "NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan"]
# Quoted values can hold commas, line breaks and doubled quotes; nothing is trimmed. Files of a folder whose titles
# differ from the first one's are an error, not read by position.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "enforceSchema": False,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _from_text(text: Column, kind: T.DataType) -> Column:
    """A text value as a column of ``kind``; NULL if it stands for a missing value or doesn't parse."""
    value = F.when(~text.isin(MISSING_TEXT), text)
    if isinstance(kind, T.DoubleType):
        return C.number_from_text(value)
    if isinstance(kind, T.LongType):
        return C.route_from_text(value)
    if isinstance(kind, T.DateType):
        return C.date_from_text(F.trim(value))
    if isinstance(kind, T.TimestampType):
        return F.coalesce(C.utc_timestamp_from_text(F.trim(value)), value.try_cast(kind))
    return value


def read_listings(spark: SparkSession, path: str, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """Raw listing snapshots with the declared schema.

    Columns are found by the titles of the listing export (``LISTING_TITLES``) or else by the schema's
    names, wherever they stand; others are ignored. A file without one of them raises an error; only the row id
    and the two times may be absent. CSV is read as text, so junk in a number or date becomes NULL
    instead of failing the scan; other text stays as it is, but for ``MISSING_TEXT``. A file without
    ``source_row_id`` gets ids in the order of its rows. ``strict`` stops with an error if a search rank has
    no number before a ``/``, a missing one included.

    A CSV file can have line breaks inside values, so one task reads a file: deliver large exports as many files.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported listings format: {fmt}")
    found = spark.read.parquet(path) if fmt == "parquet" else spark.read.options(**CSV_OPTIONS).csv(path)
    if fmt == "parquet" and set(S.field_names(S.LISTINGS)) <= set(found.columns) and not set(S.LISTING_TITLES) & set(found.columns):
        out = spark.read.schema(S.LISTINGS).parquet(path)
    else:
        source = {n: t if t in found.columns else n for t, n in S.LISTING_TITLES.items()}
        missing = [f"{n} ({t})" for t, n in S.LISTING_TITLES.items() if source[n] not in found.columns]
        if missing:
            raise ValueError(f"listings in {path} lack the columns " + ", ".join(missing))
        types = {f.name: f.dataType for f in found.schema.fields}

        def column(field: T.StructField) -> Column:
            name = source.get(field.name, field.name)
            if name not in types:
                return F.monotonically_increasing_id() if field.name == "source_row_id" else F.lit(None).cast(field.dataType)
            return (_from_text if types[name] == T.StringType() else Column.cast)(found[f"`{name}`"], field.dataType)

        out = found.select(*[column(f).alias(f.name) for f in S.LISTINGS.fields])
    if strict and (bad := out.where(C.srp_rank("srp_rank_text").isNull()).select("source_row_id", "srp_rank_text").first()):
        raise ValueError(f"listing {bad.source_row_id} in {path} has no number before '/' in its search rank {bad.srp_rank_text!r}")
    return out


def read_listing_export(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """The row id and the 15 columns of a listing export in CSV files, in the order of its titles."""
    return read_listings(spark, path, "csv", strict).select("source_row_id", *S.LISTING_TITLES.values()).withColumns(
        {c: C.nan_to_null(c) for c in S.NUMERIC_COLUMNS})


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The partner feed: every value text, exactly as delivered."""
    return spark.read.schema(S.LISTING_FEED).parquet(path)


def read_operators(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.OPERATORS).parquet(path)


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, table_path(data_dir, "listings"))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "listing_feed"))


def load_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_operators(spark, table_path(data_dir, "operators"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast to a declared schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_schema(actual: T.StructType, expected: T.StructType, what: str) -> None:
    """Stop with an error unless ``actual`` has every declared column with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, not {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"stored {what} does not match its schema: " + "; ".join(problems))


class TableStore:
    """Named tables published together, one run at a time.

    Layout under ``root``: ``runs/<run_id>/<table>/`` holds the Parquet files of a run and
    ``_commits/<run_id>`` is an empty marker created after every table of the run is written.
    Readers resolve a table through the newest committed run that holds it. Creating one file is
    atomic on HDFS and object stores, so publishing is all-or-nothing. Nothing is deleted: older
    runs stay readable until a retention job removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def new_run_id(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def run_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{name}"

    def write(self, run_id: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write one table of a run. Rows of a partition are gathered first, into as many files as
        their size needs, instead of one small file from every task."""
        path = self.run_path(run_id, name)
        if partition_by:
            df.hint("rebalance", *map(F.col, partition_by)).write.partitionBy(*partition_by).parquet(path)
        else:
            df.write.parquet(path)
        return path

    def write_text(self, run_id: str, name: str, df: DataFrame) -> str:
        """One UTF-8 text file from a one-column string frame."""
        path = self.run_path(run_id, name)
        df.coalesce(1).write.mode("errorifexists").option("encoding", "UTF-8").text(path)
        return path

    def commit(self, run_id: str) -> None:
        marker = self._Path(f"{self.root}/_commits/{run_id}")
        self._fs(self.root).create(marker, False).close()

    def committed_runs(self) -> list[str]:
        commits = self._Path(f"{self.root}/_commits")
        fs = self._fs(self.root)
        if not fs.exists(commits):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(commits))

    def latest_path(self, name: str) -> str | None:
        fs = self._fs(self.root)
        for run_id in reversed(self.committed_runs()):
            path = self.run_path(run_id, name)
            if fs.exists(self._Path(path)):
                return path
        return None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed copy of a table; with ``schema``, checked against it first."""
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        if schema is None:
            return self.spark.read.parquet(path)
        check_schema(self.spark.read.parquet(path).schema, schema, name)
        return self.spark.read.schema(schema).parquet(path)

    def read_written(self, name: str, like: DataFrame) -> DataFrame:
        """The newest committed copy of a table with the columns of ``like``. A partitioned table without
        rows has no files to take them from."""
        return self.spark.read.schema(like.schema).parquet(self.latest_path(name)).select(*like.columns)

    def read_partitions(self, name: str, column: str, like: DataFrame) -> DataFrame:
        """A table written in ``column`` partitions by several runs: each partition from the newest
        committed run that wrote it, so rerunning some partitions replaces only those. Without any, an empty
        table with the columns of ``like``."""
        fs = self._fs(self.root)
        newest: dict[str, str] = {}
        for run_id in self.committed_runs():
            folder = self._Path(self.run_path(run_id, name))
            if not fs.exists(folder):
                continue
            for status in fs.listStatus(folder):
                part = status.getPath().getName()
                if status.isDirectory() and part.startswith(f"{column}="):
                    newest[part] = status.getPath().toString()
        if not newest:
            return self.spark.createDataFrame([], like.schema)
        parts = []
        for part in sorted(newest):
            value = part.split("=", 1)[1]
            parts.append(self.spark.read.parquet(newest[part]).withColumn(column, F.lit(value)))
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df)
        return out

    def read_text(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed text {name!r} under {self.root}")
        return self.spark.read.option("wholetext", True).text(path)
