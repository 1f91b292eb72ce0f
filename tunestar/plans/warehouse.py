"""A warehouse of Parquet tables with atomic, append-only inserts.

Layout under the warehouse root::

    <root>/<table>/batch=<id>/part-*.parquet   one folder per insert
    <root>/_commits/part-*.json                 one small file per committed step

An insert writes its rows to a new batch folder; the rows become part of the
table only when the step's commit record is written afterwards, as a single
one-task Spark write.  A write that fails or a job that stops midway
therefore leaves no visible rows, a restarted run can skip the steps already
committed, and a reset is just a commit record that hides earlier batches.
Changing rows means writing the batches that hold them anew and replacing them in
one commit record; all other batches stay as they are.  Nothing is deleted but
replaced batches, on request, by the object that wrote them.  Row counts and the largest fact id are kept in the
commit records, so counting a table reads no data.

Works on any file system Spark writes to; assumes one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from tunestar.operators.star import fact_id
from tunestar.schemas import REQUIRED_COLUMNS, SORT_COLUMNS, WAREHOUSE_TABLES
from tunestar.session import configure

_log = logging.getLogger(__name__)

_COMMIT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("kind", StringType()),
        StructField("run", StringType()),
        StructField("step", StringType()),
        StructField("table_name", StringType()),
        StructField("batch", StringType()),
        StructField("rows", LongType()),
        StructField("max_id", LongType()),
    ]
)


class RequiredColumnError(ValueError):
    """A batch bound for a star table holds NULL in a required column."""


@dataclass(frozen=True)
class Batch:
    table_name: str
    batch: str
    rows: int
    max_id: int | None = None


def enforce_required(df: DataFrame, table: str) -> DataFrame:
    """Fail the running job if a required column of ``table`` is NULL.

    The check is part of the write's own projection, so it costs no extra
    pass and a failing insert commits nothing.
    """
    required = REQUIRED_COLUMNS.get(table, ())
    return df.select(
        *[
            F.coalesce(F.col(c), F.raise_error(F.lit(f"NULL in required column {table}.{c}"))).alias(c)
            if c in required
            else F.col(c)
            for c in df.columns
        ]
    )


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.schemas = dict(WAREHOUSE_TABLES if schemas is None else schemas)
        self._cache: list[dict] | None = None
        self._written: set[str] = set()

    # -- commit log ---------------------------------------------------------
    def _commits(self) -> list[dict]:
        """The commit records, oldest first (one row per committed batch or step: small)."""
        if self._cache is None:
            try:
                rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits").collect()
            except AnalysisException as e:
                # Only a missing log means that nothing was committed yet.
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._cache = sorted((r.asDict() for r in rows), key=lambda r: r["seq"])
        return self._cache

    def _record(self, entries: Iterable[dict]) -> None:
        seq = 1 + max((c["seq"] for c in self._commits()), default=0)
        rows = [
            (seq + i, e["kind"], e.get("run"), e.get("step"), e.get("table_name"), e.get("batch"),
             e.get("rows"), e.get("max_id"))
            for i, e in enumerate(entries)
        ]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.root}/_commits"
        )
        self._cache = None

    def _live_batches(self, table: str) -> list[dict]:
        live: list[dict] = []
        for c in self._commits():
            if c["table_name"] != table:
                continue
            if c["kind"] == "reset":
                live = []
            elif c["kind"] == "batch":
                live.append(c)
            elif c["kind"] == "replaced":
                live = [b for b in live if b["batch"] != c["batch"]]
        return live

    def batches(self, name: str) -> list[str]:
        """Folder names of the table's committed inserts."""
        return [b["batch"] for b in self._live_batches(name)]

    def insert(self, name: str, df: DataFrame) -> Batch:
        """Append rows matched to the table's columns by position, as INSERT INTO does."""
        target = self.schemas[name].fieldNames()
        if len(df.columns) != len(target):
            raise ValueError(f"{len(df.columns)} columns for {len(target)} in {name}")
        return self.append(name, df.toDF(*target))

    # -- reading ------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The committed rows of a table (empty, with its schema, when it has none)."""
        schema = self.schemas[name]
        paths = [f"{self.root}/{name}/batch={batch}" for batch in self.batches(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def table_with_batches(self, name: str) -> DataFrame:
        """The committed rows of a table with the ``batch`` that holds each."""
        schema = StructType([*self.schemas[name].fields, StructField("batch", StringType())])
        paths = [f"{self.root}/{name}/batch={batch}" for batch in self.batches(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)

    def batch_rows(self, batch: Batch) -> DataFrame:
        """The rows of one written batch, committed or not."""
        return self.spark.read.schema(self.schemas[batch.table_name]).parquet(f"{self.root}/{batch.table_name}/batch={batch.batch}")

    def row_count(self, name: str) -> int:
        return sum(b["rows"] or 0 for b in self._live_batches(name))

    def max_id(self, name: str) -> int | None:
        ids = [b["max_id"] for b in self._live_batches(name) if b["max_id"] is not None]
        return max(ids) if ids else None

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """(table_name, row_count) for each table, from the commit log alone."""
        names = list(self.schemas) if names is None else list(names)
        return self.spark.createDataFrame(
            [(n, self.row_count(n)) for n in names], "table_name string, row_count bigint"
        )

    def committed_steps(self, run: str) -> set[str]:
        """Steps of ``run`` whose rows are still there: emptying a table undoes its step."""
        done: set[str] = set()
        for c in self._commits():
            if c["kind"] == "reset":
                done.discard(c["table_name"])
            elif c["kind"] == "step" and c["run"] == run:
                done.add(c["step"])
        return done

    # -- writing ------------------------------------------------------------
    def write_batch(self, name: str, df: DataFrame, id_column: str | None = None) -> Batch:
        """Write rows (cast to the table's columns) to a new, not yet visible batch folder.

        Tables with a sort column are stored in its order across and within files, so
        that reading a range skips the others.  ``id_column`` is filled with new ids,
        in that last step: a task that is repeated gives its rows its own ids again.
        """
        schema = self.schemas[name]
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != id_column])
        rows = enforce_required(rows, name)
        if name in SORT_COLUMNS:
            rows = rows.repartitionByRange(SORT_COLUMNS[name]).sortWithinPartitions(SORT_COLUMNS[name])
        if id_column:
            last = self.max_id(name)
            rows = rows.withColumn(id_column, fact_id(0 if last is None else last + 1)).select(schema.fieldNames())
        batch = uuid.uuid4().hex
        path = f"{self.root}/{name}/batch={batch}"
        rows.write.parquet(path)
        self._written.add(path)
        written = self.spark.read.parquet(path)
        aggs = [F.count(F.lit(1)).alias("n")]
        if id_column:
            aggs.append(F.max(id_column).alias("m"))
        stats = written.agg(*aggs).first()
        return Batch(name, batch, int(stats["n"]), int(stats["m"]) if id_column and stats["m"] is not None else None)

    def write_changed(self, name: str, rows: DataFrame) -> list[Batch]:
        """Write what is left of some batches, each to a new, not yet visible one, in one job.

        ``rows`` are rows of :meth:`table_with_batches`, changed or fewer.  They keep their ids.
        """
        suffix = uuid.uuid4().hex
        order = ["batch", *([SORT_COLUMNS[name]] if name in SORT_COLUMNS else [])]
        rows = enforce_required(rows.withColumn("batch", F.concat_ws("-", F.substring("batch", 1, 32), F.lit(suffix))), name)
        target = f"{self.root}/{name}"
        rows.sortWithinPartitions(*order).write.partitionBy("batch").mode("append").parquet(target)
        try:
            new = self.spark.read.schema("batch string").option("basePath", target).parquet(f"{target}/batch=*-{suffix}")
            counts = new.groupBy("batch").count().collect()
        except AnalysisException as e:
            # A batch without a row left has no folder.
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            counts = []
        self._written.update(f"{target}/batch={batch}" for batch, _ in counts)
        return [Batch(name, batch, n, self.max_id(name)) for batch, n in counts]

    def commit(
        self, batches: Iterable[Batch], run: str | None = None, step: str | None = None, replaced: Iterable[tuple[str, str]] = ()
    ) -> None:
        """Make batches visible, hide ``replaced`` ones (table and batch) and record the step as done, in one atomic record."""
        entries = [{"kind": "replaced", "table_name": name, "batch": batch} for name, batch in replaced]
        entries += [
            {"kind": "batch", "run": run, "step": step, "table_name": b.table_name, "batch": b.batch,
             "rows": b.rows, "max_id": b.max_id}
            for b in batches
        ]
        if step is not None:
            entries.append({"kind": "step", "run": run, "step": step})
        if entries:
            self._record(entries)

    def replace(self, name: str, batch: Batch, run: str | None = None, step: str | None = None) -> None:
        """Make ``batch`` the table's only contents, atomically, in one commit record."""
        entries = [{"kind": "reset", "table_name": name}]
        entries.append({"kind": "batch", "run": run, "step": step, "table_name": batch.table_name,
                        "batch": batch.batch, "rows": batch.rows, "max_id": batch.max_id})
        if step is not None:
            entries.append({"kind": "step", "run": run, "step": step})
        self._record(entries)

    def append(self, name: str, df: DataFrame, id_column: str | None = None) -> Batch:
        batch = self.write_batch(name, df, id_column)
        self.commit([batch])
        _log.info("%s: %d rows inserted, %d in total", name, batch.rows, self.row_count(name))
        return batch

    def remove_files(self, replaced: Iterable[tuple[str, str]]) -> list[str]:
        """Delete the files of replaced batches (table and batch) that this object wrote.

        Returns the folders left: those of earlier runs are for the owner of the storage to remove.
        """
        left = []
        for name, batch in replaced:
            path = f"{self.root}/{name}/batch={batch}"
            if path in self._written and batch not in self.batches(name):
                folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
                self._written.discard(path)
            else:
                left.append(path)
        return left

    def reset(self, names: Iterable[str] | None = None) -> None:
        """Empty the tables (all by default) by hiding their earlier batches."""
        names = list(self.schemas) if names is None else list(names)
        self._record([{"kind": "reset", "table_name": n} for n in names])
