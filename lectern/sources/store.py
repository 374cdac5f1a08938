"""Versioned Parquet tables and saved cursors under one root folder.

Parquet files cannot be updated in place, and a table cannot be overwritten
while it is being read. Every write therefore goes to a new version folder
``<root>/<table>/v<NNNNNNNN>``; Spark's job commit writes ``_SUCCESS`` last, and
readers take the newest version holding it. A write that dies half-way leaves
a folder without ``_SUCCESS``, which readers ignore and the next write skips.
Cursors are small text files written the same way. Works on any Hadoop file
system (local, HDFS, object stores).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


SEGMENTS = 24


class TableStore:
    """Tables and load cursors of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._views: dict[str, list[tuple[str, Callable[[DataFrame], DataFrame]]]] = {}
        self._schemas: dict[str, StructType] = {}   # of version folders, which never change

    # ------------------------------------------------------------ files
    def _versions(self, folder: str) -> list[tuple[int, str, str]]:
        """(sequence, kind, path) of every version folder: kind 'v' is a full
        snapshot, kind 'a' an appended segment."""
        p = self._Path(folder)
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            name = st.getPath().getName()
            if name[:1] in ("v", "a") and name[1:].isdigit():
                out.append((int(name[1:]), name[0], f"{folder}/{name}"))
        return sorted(out)

    def _live_paths(self, name: str) -> list[str]:
        """The newest committed snapshot and the committed segments after it."""
        live: list[str] = []
        for _, kind, path in reversed(self._versions(f"{self.root}/{name}")):
            if not self._committed(path):
                continue
            live.append(path)
            if kind == "v":
                break
        return list(reversed(live))

    def _committed(self, path: str) -> bool:
        return self._fs.exists(self._Path(f"{path}/_SUCCESS"))

    def exists(self, name: str) -> bool:
        return bool(self._live_paths(name))

    def read(self, name: str) -> DataFrame:
        """The table's current rows: its snapshot plus appended segments."""
        paths = self._live_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        dfs = [self._read_version(p) for p in paths]
        out = dfs[0]
        for d in dfs[1:]:
            out = out.unionByName(d)
        return out

    def _read_version(self, path: str) -> DataFrame:
        # with a known schema Spark does not start a job that looks into the files for it
        reader = self.spark.read
        df = (reader.schema(self._schemas[path]) if path in self._schemas else reader).parquet(path)
        self._schemas[path] = df.schema
        return df

    def _next(self, name: str, kind: str) -> str:
        versions = self._versions(f"{self.root}/{name}")
        nxt = (versions[-1][0] + 1) if versions else 1
        return f"{self.root}/{name}/{kind}{nxt:08d}"

    @staticmethod
    def _writer(df: DataFrame, sorted_by: list[str] | None):
        # files in the order of these columns let readers skip what a filter leaves out, without
        # a shuffle and without a folder for each value
        if sorted_by:
            df = df.sortWithinPartitions(*sorted_by)
        # hexadecimal keys fill most of these tables; Zstandard halves them, Snappy does not
        return df.write.mode("errorifexists").option("compression", "zstd")

    def write(self, name: str, df: DataFrame, sorted_by: list[str] | None = None) -> str:
        """Write ``df`` as a new full snapshot of ``name``; return its folder."""
        path = self._next(name, "v")
        self._writer(df, sorted_by).parquet(path)
        self._schemas[path] = df.schema
        self._show(name)
        return path

    def append(self, name: str, df: DataFrame, sorted_by: list[str] | None = None) -> str:
        """Add ``df`` to ``name`` as a new segment. After ``SEGMENTS`` of them the table
        is written as one snapshot again, so that reading it stays one short plan."""
        live = self._live_paths(name)
        if not live:
            return self.write(name, df, sorted_by)
        if len(live) > SEGMENTS:
            return self.write(name, self.read(name).unionByName(df), sorted_by)
        path = self._next(name, "a")
        self._writer(df, sorted_by).parquet(path)
        self._schemas[path] = df.schema
        self._show(name)
        return path

    def publish_view(self, name: str, view: str,
                     build: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Register ``build`` of table ``name`` as the temporary view ``view``, replacing one
        of that name. Whenever this store writes the table, the view follows."""
        others = [v for v in self._views.get(name, []) if v[0] != view]
        self._views[name] = [*others, (view, build)]
        self._show(name)

    def _show(self, name: str) -> None:
        for view, build in self._views.get(name, []):
            build(self.read(name)).createOrReplaceTempView(view)

    def create_if_absent(self, name: str, schema: StructType) -> bool:
        """Create an empty typed table unless one exists; True when created."""
        if self.exists(name):
            return False
        self.write(name, self.spark.createDataFrame([], schema))
        return True

    # ---------------------------------------------------------- cursors
    def _cursor_dir(self, name: str) -> str:
        return f"{self.root}/_cursors/{name}"

    def read_cursor(self, name: str, default: str | None = None) -> str | None:
        """The last saved cursor of a feed (ISO text), or ``default``."""
        folder = self._cursor_dir(name)
        p = self._Path(folder)
        if not self._fs.exists(p):
            return default
        names = sorted(st.getPath().getName() for st in self._fs.listStatus(p)
                       if st.getPath().getName().endswith(".cursor"))
        if not names:
            return default
        stream = self._fs.open(self._Path(f"{folder}/{names[-1]}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def save_cursor(self, name: str, value: dt.date | dt.datetime | str | None) -> None:
        """Save a feed's cursor; call only after its table write committed."""
        if value is None:
            return
        text = value if isinstance(value, str) else value.isoformat()
        folder = self._cursor_dir(name)
        existing = []
        p = self._Path(folder)
        if self._fs.exists(p):
            existing = [st.getPath().getName() for st in self._fs.listStatus(p)]
        seq = 1 + max([int(n.split(".")[0]) for n in existing if n.endswith(".cursor")],
                      default=0)
        tmp = self._Path(f"{folder}/.{seq:08d}.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        self._fs.rename(tmp, self._Path(f"{folder}/{seq:08d}.cursor"))
