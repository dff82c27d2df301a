"""Warehouse tables on plain Parquet with all-or-nothing publication.

Each table lives under ``<root>/<table>/``. Replaced tables (dimensions,
summaries, staging) are written as a new ``version=<n>`` folder; facts are
appended as a new ``load=<n>`` folder. Nothing is visible until a marker naming
the version is added to ``<root>/_commits``, so a job that dies half-way
leaves the previous state readable, and a retry of the same version overwrites
its own partial output. This assumes one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import WAREHOUSE_TABLES

APPEND_TABLES = {"fact_sales"}


class Warehouse:
    """The seven warehouse tables (plus run logs) below one root folder.

    The commit log is a folder of empty marker files named
    ``<sequence>.<table>.<kind>.<version>[.<tag>]``; creating a file is atomic on the
    file systems a cluster shares (HDFS, object stores with atomic create), and
    listing the folder gives the whole log without running a Spark job. Changes published
    ``together`` share one file, ``<sequence>.together``, that lists their markers.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(WAREHOUSE_TABLES)
        if schemas:
            self.schemas.update(schemas)
        self._entries: list[tuple[int, str, str, int, int | None]] | None = None
        self._unpublished: list[str] | None = None
        self._last_read: tuple[list[str], DataFrame | None] = ([], None)

    # -- commit log -------------------------------------------------------
    def _log_dir(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, path

    def _log(self) -> list[tuple[int, str, str, int, int | None]]:
        if self._entries is None:
            fs, path = self._log_dir()
            names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
            for name in [n for n in names if n.endswith(".together")]:
                names += self.spark.read.text(f"{path}/{name}").first()[0].split(" ")
            entries = []
            for parts in (name.split(".") for name in names):
                if len(parts) in (4, 5) and parts[0].isdigit():
                    tag = int(parts[4]) if len(parts) == 5 else None
                    entries.append((int(parts[0]), parts[1], parts[2], int(parts[3]), tag))
            self._entries = sorted(entries)
        return self._entries

    def _state(self, table: str) -> dict:
        rows = [e for e in self._log() if e[1] == table]

        def top(kind=None):
            vs = [v for _, _, k, v, _ in rows if kind is None or k == kind]
            return max(vs) if vs else None

        snapshot = top("snapshot")
        tags = [t for _, _, k, v, t in rows if k == "snapshot" and v == snapshot]
        return {
            "latest": top(),
            "truncated": top("truncate"),
            "snapshot": snapshot,
            "appended": top("append"),
            "tag": tags[0] if tags else None,
        }

    def _commit(self, table: str, version: int, kind: str, tag: int | None = None) -> None:
        log = self._log()
        seq = (log[-1][0] if log else 0) + 1
        name = f"{seq:012d}.{table}.{kind}.{int(version)}" + ("" if tag is None else f".{int(tag)}")
        if self._unpublished is None:
            fs, path = self._log_dir()
            fs.create(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, name), False).close()
        else:
            self._unpublished.append(name)
        log.append((seq, table, kind, int(version), tag))

    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish all changes made inside in one step when they are complete, or none if one fails.
        Until then only this object sees them."""
        self._log()
        self._unpublished = []
        try:
            yield
            if self._unpublished:
                fs, path = self._log_dir()
                file = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
                name = self._unpublished[0].split(".")[0] + ".together"
                out = fs.create(file(path, f"_{name}"), True)
                out.write(bytearray(" ".join(self._unpublished).encode()))
                out.close()
                if not fs.rename(file(path, f"_{name}"), file(path, name)):
                    raise OSError(f"cannot publish {path}/{name}")
        except BaseException:
            self._entries = None
            raise
        finally:
            self._unpublished = None

    def snapshot_tag(self, table: str) -> int | None:
        """The tag committed with the table's visible snapshot (None when untagged or empty)."""
        state = self._state(table)
        if state["snapshot"] is None or (state["truncated"] or -1) > state["snapshot"]:
            return None
        return state["tag"]

    def append_versions(self, table: str) -> list[int]:
        """Visible load ids of an append-only table, oldest first."""
        state = self._state(table)
        low = state["truncated"] or 0
        return sorted(v for _, t, k, v, _ in self._log() if t == table and k == "append" and v > low)

    def append_tags(self, table: str) -> list[int | None]:
        """Tags committed with the visible loads of an append-only table, oldest first."""
        state = self._state(table)
        low = state["truncated"] or 0
        return [t for _, tb, k, v, t in self._log() if tb == table and k == "append" and v > low]

    def read_loads(self, table: str, after: int, upto: int) -> DataFrame:
        """Rows of the visible loads ``after < load <= upto`` of an append-only table."""
        paths = [f"{self.root}/{table}/load={v}" for v in self.append_versions(table) if after < v <= upto]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        if self._last_read[0] != paths:  # finding the files of many loads takes a while
            self._last_read = (paths, self.spark.read.schema(self.schemas[table]).parquet(*paths))
        return self._last_read[1]

    def exists(self, table: str) -> bool:
        return self._state(table)["latest"] is not None

    # -- reads --------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        schema = self.schemas[table]
        state = self._state(table)
        if state["latest"] is None:
            return self.spark.createDataFrame([], schema)
        if table in APPEND_TABLES:
            return self.read_loads(table, 0, state["latest"])
        if state["snapshot"] is None or (state["truncated"] or -1) > state["snapshot"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/version={state['snapshot']}")

    # -- writes -------------------------------------------------------------
    def replace(self, table: str, df: DataFrame, tag: int | None = None) -> None:
        """Publish ``df`` as the table's new contents in one step, with an
        optional tag committed in the same marker."""
        version = (self._state(table)["latest"] or 0) + 1
        schema = self.schemas[table]
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(
            f"{self.root}/{table}/version={version}"
        )
        self._commit(table, version, "snapshot", tag)

    def append(self, table: str, df: DataFrame, sort_by: list[str], key: str, broken: Column) -> int | None:
        """Publish ``df`` as one more load of an append-only table and return its load id.

        The largest ``key`` is committed in the same marker. Nothing is published if there are no
        rows, or if one of them is ``broken``, which is an error. Both are found while writing."""
        version = (self._state(table)["latest"] or 0) + 1
        schema = self.schemas[table]
        found = Observation()
        out = df.observe(found, F.max(key).alias("top"), F.count_if(broken).alias("broken"))
        out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        # Sorted files keep tight min/max statistics, so key filters skip row groups.
        out.sortWithinPartitions(*sort_by).write.mode("overwrite").parquet(f"{self.root}/{table}/load={version}")
        if found.get["broken"]:
            raise ValueError(f"{found.get['broken']} rows of {table} reference missing rows; nothing was appended")
        if found.get["top"] is None:
            return None
        self._commit(table, version, "append", found.get["top"])
        return version

    def truncate(self, table: str) -> None:
        """Empty a table in one step, without writing data files; its keys
        restart at 1 on the next load."""
        version = (self._state(table)["latest"] or 0) + 1
        self._commit(table, version, "truncate")

    def create(self, table: str) -> None:
        """Drop any earlier contents and publish the empty table."""
        if table in APPEND_TABLES:
            self.truncate(table)
        else:
            self.replace(table, self.spark.createDataFrame([], self.schemas[table]))

    def row_counts(self, tables: list[str]) -> DataFrame:
        """``TableName, RowCount`` for the given tables, one count per table."""
        frames = [
            self.read(t).agg(F.count(F.lit(1)).cast("long").alias("RowCount")).select(
                F.lit(t).alias("TableName"), "RowCount"
            )
            for t in tables
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
