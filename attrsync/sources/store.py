"""Folder-backed tables that can be replaced from themselves and appended exactly once.

Plain Parquet folders cannot be overwritten by a query that reads them (the
data is lost) and offer no atomic replace.  A :class:`Table` therefore writes
every change as a new *commit* folder next to the old ones::

    <root>/c00000001-replace/           complete rows of the table
    <root>/c00000002-append-<tag>/      rows added on top
    <root>/c00000002-.../_COMMITTED     written only after the data is complete

A reader takes the latest committed ``replace`` (or ``compact``, which
:meth:`Table.compact` and :meth:`Table.purge` write) and every ``append`` after it.  A failed or
interrupted write leaves a folder without ``_COMMITTED``, which readers ignore, so
readers always see a complete version.
Appends carry a tag; appending a tag that is already committed is a no-op,
which makes retried appends (restarted runs, replayed stream batches) exactly
once.  One writer per table at a time is assumed.  Old commits stay on disk
until the owner of the storage removes them; :meth:`Table.purge` names those that
must go, and empties by itself only what the same object wrote before.

Paths go through the Hadoop FileSystem API, so any cluster file system works;
finding the committed folders takes one listing and one glob, however many
commits there are.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME = re.compile(r"^c(\d{8,})-(replace|append|compact)(?:-(.+))?$")
WRITE_MODES = ("replace", "append")


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory), which a cluster points at shared storage.  Each call returns
    a fresh, uniquely named location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    return f"{root.rstrip('/')}/attrsync/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Commit:
    seq: int
    kind: str
    tag: str | None
    location: str


class Table:
    """A table stored as a folder of commits; see the module documentation."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self._written: set[str] = set()

    def with_schema(self, schema: StructType) -> Table:
        """The same folder read with another schema (after a replace changed it)."""
        other = Table(self.spark, self.location, schema)
        other._written = self._written
        return other

    # -- listing -----------------------------------------------------------
    def _commits(self) -> tuple[list[Commit], int]:
        fs, root = _path(self.spark, self.location)
        if not fs.exists(root):
            return [], 0
        markers = fs.globStatus(_path(self.spark, f"{self.location}/c*/{COMMIT_MARKER}")[1]) or []
        committed = {m.getPath().getParent().getName() for m in markers}
        done, highest = [], 0
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            match = _COMMIT_NAME.match(name)
            if not match or not status.isDirectory():
                continue
            seq = int(match.group(1))
            highest = max(highest, seq)
            if name in committed:
                done.append(Commit(seq, match.group(2), match.group(3), f"{self.location}/{name}"))
        done.sort(key=lambda c: c.seq)
        return done, highest

    def live_commits(self) -> list[Commit]:
        """The committed folders a reader combines: last replace and later appends."""
        done, _ = self._commits()
        start = max((i for i, c in enumerate(done) if c.kind in ("replace", "compact")), default=0)
        return done[start:]

    def next_commit(self) -> int:
        """The number that the next commit gets; larger than that of any stored row's commit."""
        return self._commits()[1] + 1

    def exists(self) -> bool:
        return bool(self.live_commits())

    def has_tag(self, tag: str) -> bool:
        done, _ = self._commits()
        start = max((i for i, c in enumerate(done) if c.kind == "replace"), default=0)
        return any(c.tag == tag for c in done[start:])

    # -- reading -----------------------------------------------------------
    def _scan(self, commits: list[Commit]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[c.location for c in commits])

    def read(self) -> DataFrame:
        """All rows of the table; an empty frame if nothing was committed yet."""
        commits = self.live_commits()
        return self._scan(commits) if commits else self.spark.createDataFrame([], self.schema)

    # -- writing -----------------------------------------------------------
    def _align(self, df: DataFrame) -> DataFrame:
        """Columns matched by name and cast to the table schema; unknown columns refused."""
        names = set(df.columns)
        extra = names - {f.name for f in self.schema.fields}
        if extra:
            raise ValueError(f"{self.location}: unknown columns {sorted(extra)}")
        return df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in self.schema.fields
            ]
        )

    def _commit(self, df: DataFrame, kind: str, tag: str | None) -> Commit:
        _, highest = self._commits()
        name = f"c{highest + 1:08d}-{kind}" + (f"-{tag}" if tag else "")
        location = f"{self.location}/{name}"
        df.write.mode("errorifexists").parquet(location)
        self._mark(location)
        return Commit(highest + 1, kind, tag, location)

    def _mark(self, location: str) -> None:
        """Make a completely written commit visible."""
        fs, marker = _path(self.spark, f"{location}/{COMMIT_MARKER}")
        fs.create(marker, False).close()
        self._written.add(location)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Make ``df`` the whole content of the table and return the table.

        ``df`` may read this same table: the new rows go to a new folder and
        become visible only once complete.  With a ``tag`` already committed
        the call does nothing (a replayed step).
        """
        if tag is None or not self.has_tag(tag):
            self._commit(self._align(df), "replace", tag)
        return self.read()

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Add the rows of ``df`` and return the table.

        With a ``tag`` that is already committed the call does nothing, so a
        retried append of the same rows is applied once.
        """
        if not self.exists():
            raise ValueError(f"{self.location}: cannot append to a table that does not exist")
        if tag is None or not self.has_tag(tag):
            self._commit(self._align(df), "append", tag)
        return self.read()

    def append_each(self, df: DataFrame, tag: str) -> DataFrame:
        """Add the rows of ``df`` as one append per value of its column ``tag``, numbered in the order of the values.

        For loading a history of appends: one job writes them all, then each becomes visible as a whole.
        Tags that are already committed are left out.
        """
        done, highest = self._commits()
        known = [c.tag for c in done if c.tag is not None]
        rows = df.where(~F.col(tag).isin(known)) if known else df
        staged = f"{self.location}/staged-{uuid.uuid4().hex[:12]}"
        columns = [f.name for f in self.schema.fields]
        aligned = rows.select(*columns, F.concat(F.lit("t"), F.col(tag)).alias("_append"))
        tasks = self.spark.sparkContext.defaultParallelism
        aligned.repartition(tasks, "_append").write.partitionBy("_append").parquet(staged)
        fs, root = _path(self.spark, staged)
        folders = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())

        def publish(seq: int, name: str) -> None:
            location = f"{self.location}/c{seq:08d}-append-{name.removeprefix('_append=t')}"
            if not fs.rename(_path(self.spark, f"{staged}/{name}")[1], _path(self.spark, location)[1]):
                raise OSError(f"cannot move an append to {location}")
            self._mark(location)

        with ThreadPoolExecutor(16) as pool:
            list(pool.map(publish, range(highest + 1, highest + 1 + len(folders)), folders))
        return self.read()

    def purge(self, keep: DataFrame) -> list[str]:
        """Make ``keep`` the whole content and leave no older version to this table's readers.

        Tags stay known.  Files of older versions that this object wrote are deleted.  The folders of all others are
        returned: they may still hold purged rows until the owner of the storage deletes them.
        """
        current = self._commit(self._align(keep), "compact", None)
        fs, root = _path(self.spark, self.location)
        left = []
        for folder in fs.listStatus(root):
            location = f"{self.location}/{folder.getPath().getName()}"
            if not folder.isDirectory() or location == current.location:
                continue
            files = [f.getPath() for f in fs.listStatus(folder.getPath()) if f.getPath().getName() != COMMIT_MARKER]
            if location in self._written:
                for file in files:
                    fs.delete(file, True)
            elif files:
                left.append(location)
        return left

    def compact(self, rows: DataFrame | None = None) -> DataFrame:
        """Fold the appends since the last replacement into one complete version and return the table.

        Tags stay known, so an append made before is still applied only once.
        ``rows`` stores a shorter form of the same content.
        """
        if len(self.live_commits()) > 1:
            self._commit(self._align(self.read() if rows is None else rows), "compact", None)
        return self.read()

    def write(self, df: DataFrame, mode: str, tag: str | None = None) -> DataFrame:
        """Replace or append; any other mode raises before anything is written."""
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
        if mode == "replace":
            return self.replace(df, tag)
        return self.append(df, tag)
