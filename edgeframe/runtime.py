"""Where jobs keep their intermediate and output tables.

Iterative jobs cut their lineage by writing each completed step to a folder
that every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local session without one gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from types import ModuleType

from pyspark import cloudpickle

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="edgeframe-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/edgeframe/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_by_key(df: DataFrame, keys: list[str], parts: int, folder: str | None = None, shuffle: bool = True) -> DataFrame:
    """Write ``df`` once in ``parts`` buckets of its ``keys``, for joins on these keys in a loop.

    Joins on all keys then shuffle only their other side. Spark keeps buckets only
    for named tables, so the table gets a name while it is opened; dropping the
    name leaves its files in the run folder. With ``folder``, a later call opens
    what an earlier one with as many parts has finished there. Without ``shuffle``
    every task writes its rows straight to their buckets, which suits few large rows.
    """
    spark = df.sparkSession
    name = f"edgeframe_{uuid.uuid4().hex}"
    done = finished_folders(spark, f"{folder}/parts={parts}") if folder else []
    if done:
        columns, by = ", ".join(f"`{c}` {t}" for c, t in df.dtypes), ", ".join(f"`{k}`" for k in keys)
        place = done[0].replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {parts} BUCKETS LOCATION '{place}'")
    else:
        path = f"{folder}/parts={parts}/{uuid.uuid4().hex}" if folder else new_run_dir(spark, "buckets")
        dealt = df.repartition(parts, *keys) if shuffle else df
        dealt.write.bucketBy(parts, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


class StepLog:
    """Tables that a loop writes step by step, each in a folder of its own under ``folder``.

    Reading a step back cuts the lineage and lets the next plan take its sizes
    from the files; the estimates of checkpointed tables grow with every join of
    a long loop. A loop that is called again with the same folder finds its
    finished steps and goes on after them. A step that was cut off is written
    anew beside its remains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._paths: dict[str, dict[int, str]] = {}
        self._schemas: dict[str, StructType] = {}

    def _known(self, name: str) -> dict[int, str]:
        if name not in self._paths:
            jvm = self.spark.sparkContext._jvm
            marks = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/*/*/_SUCCESS")
            files = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
            found = sorted(f.getPath().getParent().toString() for f in files or [])
            self._paths[name] = {int(path.split("/")[-2]): path for path in found}
        return self._paths[name]

    def last(self, name: str) -> int | None:
        """Number of the last finished step, or None before the first."""
        return max(self._known(name), default=None)

    def write(self, df: DataFrame, name: str, step: int = 0) -> DataFrame:
        known = self._known(name)
        path = f"{self.folder}/{name}/{step}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        known[step], self._schemas[name] = path, df.schema
        return self.read(name, step)

    def _reader(self, name: str) -> DataFrameReader:
        return self.spark.read.schema(self._schemas[name]) if name in self._schemas else self.spark.read

    def read(self, name: str, step: int = 0) -> DataFrame:
        return self._reader(name).parquet(self._known(name)[step])

    def read_all(self, name: str) -> DataFrame:
        """All finished steps of a table together; there has to be one."""
        return self._reader(name).parquet(*self._known(name).values())


def read_parquet_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet folder, or return None when it does not exist yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def run_folder(spark: SparkSession, out_dir: str, mode: str) -> str:
    """Where a job that writes to ``out_dir`` keeps its progress.

    Normally that is a folder beside the output, so that the next call resumes.
    A call that overwrites earlier output starts afresh: its input may differ.
    """
    return new_run_dir(spark, "overwrite") if mode == "overwrite" else f"{out_dir}/run"


def own_run_dir(run_dir: str, rows: DataFrame, *settings: object) -> str:
    """Subfolder of ``run_dir`` for this input and these settings.

    The name is a digest of both, so a later call resumes only a run over the
    same rows (in any order) with the same settings, and never another one's.
    """
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    identity = [*rows.agg(F.count("*"), digest).first(), rows.schema.simpleString(), *settings]
    return f"{run_dir}/{hashlib.sha256(repr(identity).encode()).hexdigest()[:16]}"


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that match ``path/*`` and were written to their end.

    Spark marks a finished write with ``_SUCCESS``; folders without it may lack files.
    """
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [f.getPath().getParent().toString() for f in files or []]


def read_finished(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the attempts under ``path`` that were written to their end, or None without any."""
    found = finished_folders(spark, path) + finished_folders(spark, f"{path}/*")
    return spark.read.option("basePath", path).parquet(*found) if found else None


def ship_with_tasks(module: ModuleType) -> None:
    """Send the Python functions of ``module`` to tasks by value.

    Functions run by Python workers (pandas batch and state functions) are then
    usable on executors where this package is not installed.
    """
    cloudpickle.register_pickle_by_value(module)
