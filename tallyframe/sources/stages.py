"""Stage storage: atomic, restartable outputs in a shared folder.

A stage writes its output into a fresh folder `{root}/{stage}/run-{id}` and only then creates an
empty marker file `{root}/{stage}/_markers/{fingerprint}__{id}__{rows}`. Readers look for a
marker, so a half-written output is never visible, and a rerun whose fingerprint (input files'
paths, sizes and modification times, plus upstream run ids and parameters) matches a marker
reuses that output instead of recomputing it. Nothing is overwritten or deleted.

All file operations go through Hadoop's FileSystem API, so the root may be a local path, HDFS or
an object store. The root comes from the session's `spark.checkpoint.dir`, the shared folder that a
cluster names for lineage cuts.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameWriter

# From this many columns on, tables are written without dictionaries.
WIDE_COLUMNS = 200


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or the context's checkpoint folder).

    A cluster must name one: every executor reads what another wrote. Only a local-mode session
    without the setting gets a fresh temporary folder of its own, since there all tasks share
    one machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _code_version() -> str:
    """Hash of this package's source, so a changed job never reuses outputs of an older version."""
    from pathlib import Path

    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha256()
    for f in sorted(root.rglob("*.py")):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


CODE_VERSION = _code_version()


def input_fingerprint(spark: SparkSession, paths: Sequence[str], extra: object = None) -> str:
    """Hash of every file under `paths` (path, length, modification time), `extra` and the code version."""
    parts = [("code", CODE_VERSION)]
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            parts.append((path, "missing"))
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            parts.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    parts.sort(key=str)
    blob = json.dumps([parts, extra], sort_keys=True, default=str).encode()
    return hashlib.sha256(blob).hexdigest()[:24]


@dataclass(frozen=True)
class StageResult:
    stage: str
    path: str
    run_id: str
    rows: int
    reused: bool


class StageStore:
    """Completed stage outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self, stage: str) -> str:
        return f"{self.root}/{stage}/_markers"

    def find(self, stage: str, fingerprint: str) -> StageResult | None:
        for name in list_names(self.spark, self._markers(stage)):
            parts = name.split("__")
            if len(parts) == 3 and parts[0] == fingerprint:
                run_id, rows = parts[1], int(parts[2])
                return StageResult(stage, f"{self.root}/{stage}/run-{run_id}", run_id, rows, True)
        return None

    def run(
        self,
        stage: str,
        fingerprint: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        count: Callable[[DataFrame], int] | None = None,
    ) -> StageResult:
        """Reuse the completed output for `fingerprint`, or build, write and mark a new one."""
        done = self.find(stage, fingerprint)
        if done is not None:
            return done
        run_id = uuid.uuid4().hex[:16]
        path = f"{self.root}/{stage}/run-{run_id}"
        writer = new_table_writer(build())
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self.spark.read.parquet(path)
        rows = count(written) if count is not None else written.count()
        fs, marker = _fs(self.spark, f"{self._markers(stage)}/{fingerprint}__{run_id}__{rows}")
        fs.create(marker, False).close()
        return StageResult(stage, path, run_id, rows, False)

    def write_many(
        self, stage: str, fingerprint: str, build: Callable[[], dict[str, DataFrame | Callable[[str], DataFrame | None]]]
    ) -> StageResult:
        """Like `run` for a stage with several named outputs (`{path}/{name}`); rows are summed.

        An output may be a function of `path`, which can read those written before it. One that writes
        its output itself, such as a model or a CSV file, returns None.
        """
        done = self.find(stage, fingerprint)
        if done is not None:
            return done
        run_id = uuid.uuid4().hex[:16]
        path = f"{self.root}/{stage}/run-{run_id}"
        rows = 0
        for name, made in build().items():
            df = made if isinstance(made, DataFrame) else made(path)
            if df is None:
                continue
            new_table_writer(df).parquet(f"{path}/{name}")
            rows += self.spark.read.parquet(f"{path}/{name}").count()
        fs, marker = _fs(self.spark, f"{self._markers(stage)}/{fingerprint}__{run_id}__{rows}")
        fs.create(marker, False).close()
        return StageResult(stage, path, run_id, rows, False)


def new_table_writer(df: DataFrame) -> DataFrameWriter:
    """Writes to a folder that must not exist yet.

    Parquet keeps a dictionary per column while it writes. With hundreds of columns, or in vectors of as many
    features, looking each value up takes longer than all else and saves little space.
    """
    writer = df.write.mode("errorifexists")
    vectors = any(f.dataType.typeName() == "vectorudt" for f in df.schema)
    return writer.option("parquet.enable.dictionary", "false") if vectors or len(df.columns) >= WIDE_COLUMNS else writer


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a DataFrame as Parquet into a folder that must not exist yet; returns the path."""
    writer = new_table_writer(df)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:16]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, computed once and read from a new folder under the shared folder."""
    path = fresh_path(df.sparkSession, name)
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))
