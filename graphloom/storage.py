"""Shared folders and per-round state storage for iterative jobs.

Iterative graph algorithms re-join their state to the edges every round.  A
lazily built loop grows its plan (and Catalyst's size estimate) without bound,
so each round is written as Parquet and read back.  The folder lives under the
cluster's shared ``spark.checkpoint.dir``: the files survive lost executors,
the scan reports its real size to the optimizer (so broadcast decisions are
made on measured data), and a stopped run can pick up its last finished round.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints, as configured on the session.

    A local session, which has one machine only, gets a temporary folder if none is set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local") and "local-cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "graphloom needs a shared folder for loop state: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/graphloom/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 marker file (used for job progress markers)."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


class RoundStore:
    """Numbered snapshots of a DataFrame in one folder.

    ``save(df, step)`` writes the snapshot and returns a DataFrame that scans
    it; ``latest()`` finds the highest completed step, so a rerun pointed at the
    same folder resumes where the last run stopped.  Each save goes to its own
    uniquely named sub-folder, so an interrupted write from an earlier run is
    never reused or overwritten.  Only snapshots written by this object are ever
    deleted, and only once ``keep`` newer ones exist.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = 2):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keep = keep
        self._written: list[str] = []

    def save(self, df: DataFrame, step: int) -> DataFrame:
        """Write a snapshot and return a scan of it."""
        path = f"{self.folder}/step={step:06d}.{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._written.append(path)
        self._prune()
        return self.spark.read.parquet(path)

    def _prune(self) -> None:
        if self.keep is None:
            return
        while len(self._written) > self.keep:
            remove_written(self.spark, self._written.pop(0))

    def completed_steps(self) -> dict[int, str]:
        steps: dict[int, str] = {}
        for name in list_children(self.spark, self.folder):
            if not name.startswith("step="):
                continue
            path = f"{self.folder}/{name}"
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                continue
            step = int(name[len("step="):].split(".")[0])
            steps[step] = path
        return steps

    def latest(self) -> tuple[int, DataFrame] | None:
        steps = self.completed_steps()
        if not steps:
            return None
        step = max(steps)
        return step, self.spark.read.parquet(steps[step])

    def read_all(self) -> DataFrame:
        """All completed snapshots scanned together (they must share a schema)."""
        paths = [path for _, path in sorted(self.completed_steps().items())]
        return self.spark.read.parquet(*paths)

    def load(self, step: int) -> DataFrame | None:
        path = self.completed_steps().get(step)
        return None if path is None else self.spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return a scan of it.

    Used for inputs a loop reads every round (edge tables, weights): the loop
    then re-reads measured files instead of recomputing a join per round.
    """
    path = f"{folder or new_work_dir(spark, name)}/{name}.{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
