"""Bucketed tables that change in one step.

A version is a small JSON file that names the folder holding each bucket's rows.  A
change writes new folders beside the old ones and then renames its version file into
place.  Readers therefore see the whole old or the whole new table, and a job that stops
before the rename has changed nothing.  Buckets that a change leaves alone are shared by
both versions, and earlier versions stay readable.

The rename has to be atomic, as on HDFS and local disks.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Version:
    """One state of a table: folders (relative to it) and row counts by bucket."""
    number: int
    buckets: int
    schema: str
    folders: dict[int, str] = field(default_factory=dict)
    rows: dict[int, int] = field(default_factory=dict)


def _files(spark: SparkSession, path: str):
    """Hadoop's path, file system and configuration for ``path``."""
    where, conf = spark._jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration()
    return where, where.getFileSystem(conf), conf


def _version_file(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/versions/{number:010d}.json"


def load_version(spark: SparkSession, table_dir: str, number: int | None = None) -> Version | None:
    """The stated version or else the latest one; None if the table has none yet."""
    if number is None:
        folder, store, _ = _files(spark, f"{table_dir.rstrip('/')}/versions")
        names = [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []
        numbers = [int(name[:-5]) for name in names if name.endswith(".json")]
        if not numbers:
            return None
        number = max(numbers)
    state = json.loads(spark.read.text(_version_file(table_dir, number), wholetext=True).head()[0])
    folders, rows = ({int(bucket): value for bucket, value in state[name].items()} for name in ("folders", "rows"))
    return Version(number, state["buckets"], state["schema"], folders, rows)


def publish(spark: SparkSession, table_dir: str, version: Version) -> None:
    """Make ``version`` the latest one; FileExistsError if another change took its number."""
    path = _version_file(table_dir, version.number)
    target, store, conf = _files(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = store.create(draft, False)
    out.write(json.dumps({name: getattr(version, name) for name in ("buckets", "schema", "folders", "rows")}).encode())
    out.close()
    options = spark.sparkContext._gateway.new_array(getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)
    except Py4JJavaError as error:
        store.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            raise FileExistsError(f"version {version.number} of {table_dir} was published by another job") from error
        raise


def write_buckets(rows: DataFrame, table_dir: str, before: Version | None, buckets: int,
                  replaced: list[int] | None = None) -> Version:
    """Write ``rows`` (with a column ``bucket``) and return the version that follows ``before``.

    The new version keeps the buckets of ``before`` that are not ``replaced`` (None: keeps
    none).  It takes effect when published.
    """
    spark = rows.sparkSession
    folder = f"data/{uuid.uuid4().hex}"
    path = f"{table_dir.rstrip('/')}/{folder}"
    rows.write.partitionBy("bucket").parquet(path)
    schema = rows.drop("bucket").schema
    counts = {r["bucket"]: r["count"] for r in spark.read.schema(rows.schema).parquet(path)
              .groupBy("bucket").agg(F.count("*").alias("count")).collect()}
    kept = set() if before is None or replaced is None else set(before.folders).difference(replaced)
    return Version(before.number + 1 if before else 1, buckets, schema.json(),
                   {**{b: before.folders[b] for b in kept}, **{b: f"{folder}/bucket={b}" for b in counts}},
                   {**{b: before.rows[b] for b in kept}, **counts})


def read_buckets(spark: SparkSession, table_dir: str, version: Version, wanted: list[int] | None = None) -> DataFrame:
    """The rows of all or only the ``wanted`` buckets of a version."""
    schema = StructType.fromJson(json.loads(version.schema))
    folders = [f"{table_dir.rstrip('/')}/{folder}" for bucket, folder in sorted(version.folders.items())
               if wanted is None or bucket in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
