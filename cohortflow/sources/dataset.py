"""The analytics dataset: named tables stored as Parquet version folders.

Every write of a table goes to a new folder ``<root>/<table>/v<NNNNNN>``
whose rows are in ``data/``. Spark's job commit writes ``data/_SUCCESS``
last, and readers only consider committed versions, so a reader sees either
the previous table or the new one, never a mix, and a failed write leaves
the old table in place. Versions written together carry the mark of their run
and count once the run's commit file exists. Overwriting a path while reading from it would
destroy the data; writing a new version never does. An append is a version
marked ``_APPEND`` whose rows add to the versions before it; a drop is a
version holding only a ``_DROPPED`` marker; a widened schema is stored as
``_schema.json`` with the version that needs it. Nothing is ever deleted, so
a reader that resolved an older version keeps working; pruning old versions
is left to the operator of the storage.

One writer per dataset is assumed, as with any table without a transaction
log.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"
_DROPPED = "_DROPPED"
_APPEND = "_APPEND"
_SCHEMA = "_schema.json"
_RUN = "_RUN-"
_RUNS = "_runs"


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job output.

    Jobs that must write but are given no dataset location put their tables
    under this folder, which on a cluster is shared storage every executor
    can reach. A session in local mode without one gets a fresh temporary
    folder (its only machine is also its storage); on a cluster an unset
    ``spark.checkpoint.dir`` is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cohortflow-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage or pass a dataset root"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's work root."""
    return f"{work_root(spark)}/cohortflow/{job}/{uuid.uuid4().hex}"


class FileSystem:
    """Minimal access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self.path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(self.path(p))]

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def touch(self, p: str) -> None:
        self._fs.create(self.path(p), False).close()

    def write_text(self, p: str, text: str) -> None:
        out = self._fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class Dataset:
    """A folder of versioned tables, read and written by name.

    A version folder holds the rows in ``data/`` and, optionally, a marker:
    ``_APPEND`` (the rows add to the previous versions), ``_DROPPED`` (the
    table is hidden) or ``_schema.json`` (the table's declared, possibly
    widened, schema). A version counts once ``data/_SUCCESS`` exists.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)
        self._run: str | None = None

    @contextmanager
    def together(self) -> Iterator[None]:
        """Make all tables written in the block visible at once, or none if it fails.

        Within the block, this object already reads the new versions. A block
        inside another one belongs to it.
        """
        if self._run:
            yield
            return
        self._run = uuid.uuid4().hex
        try:
            yield
            self.fs.touch(f"{self.root}/{_RUNS}/{self._run}")
        finally:
            self._run = None

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        versions = [v for v in self.fs.children(self._table_dir(name)) if v.startswith("v")]
        return sorted(versions, key=lambda v: int(v[1:]))

    def _new_version(self, name: str) -> str:
        versions = self._versions(name)
        last = int(versions[-1][1:]) if versions else 0
        folder = f"{self._table_dir(name)}/v{last + 1:06d}"
        self.fs.mkdirs(folder)
        if self._run:
            self.fs.touch(f"{folder}/{_RUN}{self._run}")
        return folder

    def segments(self, name: str) -> tuple[list[str], str | None]:
        """Data folders that make up the table, oldest first, and its schema file."""
        folders: list[str] = []
        schema_file = None
        for version in reversed(self._versions(name)):
            folder = f"{self._table_dir(name)}/{version}"
            marks = set(self.fs.children(folder))
            run = next((m.removeprefix(_RUN) for m in marks if m.startswith(_RUN)), self._run)
            if run != self._run and not self.fs.exists(f"{self.root}/{_RUNS}/{run}"):
                continue
            if _DROPPED in marks:
                break
            if _SUCCESS not in set(self.fs.children(f"{folder}/data")):
                continue
            folders.append(f"{folder}/data")
            if schema_file is None and _SCHEMA in marks:
                schema_file = f"{folder}/{_SCHEMA}"
            if _APPEND not in marks:
                break
        return list(reversed(folders)), schema_file

    def exists(self, name: str) -> bool:
        return bool(self.segments(name)[0])

    def current_version(self, name: str) -> str | None:
        """Folder of the newest committed version, or None if absent."""
        folders, _ = self.segments(name)
        return folders[-1].rsplit("/", 1)[0] if folders else None

    def _save(self, folder, df, partition_by, fmt, options) -> None:
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(f"{folder}/data")

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: list[str] | None = None,
        schema: T.StructType | None = None,
        options: dict[str, str] | None = None,
    ) -> str:
        """Replace ``name`` by the rows of ``df``; returns the version folder."""
        folder = self._new_version(name)
        if schema is not None:
            self.fs.write_text(f"{folder}/{_SCHEMA}", schema.json())
        self._save(folder, df, partition_by, "parquet", options)
        return folder

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: list[str] | None = None,
        schema: T.StructType | None = None,
    ) -> str:
        """Add the rows of ``df`` to ``name``; they become visible together."""
        folder = self._new_version(name)
        self.fs.touch(f"{folder}/{_APPEND}")
        if schema is not None:
            self.fs.write_text(f"{folder}/{_SCHEMA}", schema.json())
        self._save(folder, df, partition_by, "parquet", None)
        return folder

    def schema(self, name: str) -> T.StructType | None:
        """The stored declared schema of ``name``, if one was written."""
        _, schema_file = self.segments(name)
        if schema_file is None:
            return None
        return T.StructType.fromJson(json.loads(self.fs.read_text(schema_file)))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of ``name`` under ``schema``, else its stored or inferred schema."""
        folders, _ = self.segments(name)
        if not folders:
            raise FileNotFoundError(f"table {name!r} does not exist in {self.root}")
        schema = schema or self.schema(name)

        def load(folder: str) -> DataFrame:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(folder)

        # Segments are read one by one: partition discovery does not accept
        # several partitioned roots in one read.
        frames = [load(folder) for folder in folders]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

    def compact(self, name: str, max_segments: int = 1) -> bool:
        """Rewrite ``name`` as one full version when it has more segments.

        Appends leave one segment each and readers union them; compaction
        writes the current rows once more as a full version, so later reads
        open one folder. The older versions stay where they are.
        """
        folders, _ = self.segments(name)
        if len(folders) <= max_segments:
            return False
        self.write(name, self.read(name), schema=self.schema(name))
        return True

    def drop(self, name: str) -> None:
        """Hide ``name`` from readers; no error if it does not exist."""
        if not self.exists(name):
            return
        folder = self._new_version(name)
        self.fs.touch(f"{folder}/{_DROPPED}")
