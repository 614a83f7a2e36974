"""Warehouse storage on plain Parquet directories.

Parquet tables take neither ``MERGE`` nor ``UPDATE``, and overwriting a directory
that the same plan reads destroys it. So a rewritten table (a dimension) is kept
as numbered snapshots: each write goes to a new ``v000001``-style directory and a
reader takes the newest one that Spark committed (it carries ``_SUCCESS``). A load names
its snapshots after its run (``v000001-<run>``), and they count once the run commits.
Append-only tables (facts, quarantine, audit log) take ``mode("append")`` writes.
A snapshot can keep its final rows (closed versions of a dimension) apart. Later snapshots
then leave them where they are, so a load writes only what can still change.
One writer per warehouse is assumed.

Scratch and warehouse folders live under the shared folder the session names in
``spark.checkpoint.dir`` (or ``spark.starweave.root`` when given), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT_CONF = "spark.starweave.root"
RUN_COLUMN = "load_run"
PART_COLUMN = "part"
#: Tables are mostly ids, which this codec writes smaller than Spark's default does.
COMPRESSION = "zstd"
#: Ends the name of the run that keeps the finished tables of a load that failed.
PARTLY = "-finished"


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jpath(spark, path)
    return bool(fs.exists(p))


def file_stamps(spark: SparkSession, pattern: str) -> tuple:
    """Path, size and change time of the files that a glob pattern names, or that lie in folders it names."""
    fs, p = _jpath(spark, pattern)
    stamps = []
    for found in fs.globStatus(p) or []:
        for file in fs.listStatus(found.getPath()):
            stamps.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(stamps))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jpath(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _jpath(spark, path)
    fs.mkdirs(p)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; it must be set (a shared folder on a cluster)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str = "scratch") -> DataFrame:
    """Write ``df`` once to a new folder under the shared work folder and read it back.

    Cuts the lineage like a reliable checkpoint, but the plan runs once (a
    DataFrame checkpoint of an unpersisted plan computes it twice) and later
    reads get Parquet column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"scratch/{label}")
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def work_root(spark: SparkSession) -> str:
    """``spark.starweave.root`` if set, else ``<spark.checkpoint.dir>/starweave``.

    The configured checkpoint folder is used rather than the per-application
    folder Spark creates inside it, so a restarted application finds the
    warehouses and run folders of the one before it.
    """
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/starweave"


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder for one run (never reused, never cleared)."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_run_id(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Tables of one warehouse under ``root``.

    Snapshot tables: ``root/<table>/v000001``, ``v000002``, ... Append tables:
    ``root/<table>`` written with ``mode("append")``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # snapshot tables -------------------------------------------------------
    def sources(self, table: str, runs: list[str]) -> tuple[list[str], list[str]]:
        """Folders that hold a table as of the committed ``runs``, and which of them an append table shows."""
        versions = self.versions(table, runs)
        if versions:
            return self._folders(table, versions), []
        shown = self._runs_of(table, runs)
        return ([self.path(table)] if shown else []), shown

    def _parts(self, path: str) -> dict[str, str]:
        """Folders of a snapshot's ``open`` and ``final`` rows; none if it keeps all together."""
        prefix = f"{PART_COLUMN}="
        return {d[len(prefix) :]: f"{path}/{d}" for d in list_dirs(self.spark, path) if d.startswith(prefix)}

    def _folders(self, table: str, versions: list[str]) -> list[str]:
        """Folders of the newest snapshot's rows, the one with open rows first.

        Final rows lie with the snapshot that first held them, back to the last snapshot
        that kept all rows together; the one after it took over the final ones among them.
        """
        newest = f"{self.path(table)}/{versions[-1]}"
        parts = self._parts(newest)
        if not parts:
            return [newest]
        found = [parts["open"]] if "open" in parts else []
        for version in reversed(versions):
            parts = self._parts(f"{self.path(table)}/{version}")
            if not parts:
                break
            found += [parts["final"]] if "final" in parts else []
        return found

    def versions(self, table: str, runs: list[str] | None = None) -> list[str]:
        """Snapshot folders that readers may see (as of the committed ``runs``), oldest first."""
        base, done = self.path(table), None if runs is None else set(runs)
        found = []
        for d in list_dirs(self.spark, base):
            if not d.startswith("v") or not path_exists(self.spark, f"{base}/{d}/_SUCCESS"):
                continue
            run = d.partition("-")[2]
            if run and done is None:
                done = set(self.committed_runs())
            if not run or run in done or run + PARTLY in done:
                found.append(d)
        return found

    def has(self, table: str) -> bool:
        if self.versions(table):
            return True
        if self._runs_of(table):
            return True
        return path_exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest snapshot, or the committed rows of an append table."""
        versions = self.versions(table)
        if versions:
            return self._reader(schema).parquet(*self._folders(table, versions))
        runs = self._runs_of(table)
        if runs:
            df = self._reader(schema, with_run=True).parquet(self.path(table))
            return df.where(F.col(RUN_COLUMN).isin(*runs)).drop(RUN_COLUMN)
        return self._reader(schema).parquet(self.path(table))

    def read_open(self, table: str, most_parts: int = 50) -> tuple[DataFrame, bool]:
        """Rows of a snapshot table that can still change, and whether to keep all together next.

        Once final rows lie in ``most_parts`` folders all rows come back, and the next
        snapshot should be written without keeping any apart.
        """
        folders = self._folders(table, self.versions(table))
        scattered = len(folders) > most_parts
        return self.spark.read.parquet(*folders if scattered else folders[:1]), scattered

    def _reader(self, schema, with_run: bool = False):
        reader = self.spark.read
        if schema is not None:
            if with_run:
                schema = T.StructType([*schema.fields, T.StructField(RUN_COLUMN, T.StringType())])
            reader = reader.schema(schema)
        return reader

    def _runs_of(self, table: str, runs: list[str] | None = None) -> list[str]:
        """Committed runs that appended to ``table``."""
        prefix = f"{RUN_COLUMN}="
        folders = [d[len(prefix):] for d in list_dirs(self.spark, self.path(table)) if d.startswith(prefix)]
        if not folders:
            return []
        done = set(self.committed_runs() if runs is None else runs)
        return [r for r in folders if r in done]

    def committed_runs(self) -> list[str]:
        fs, p = _jpath(self.spark, f"{self.root}/_commits")
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p))

    def commit(self, run_id: str) -> None:
        """Make the rows appended by ``run_id`` visible (an empty marker file)."""
        fs, p = _jpath(self.spark, f"{self.root}/_commits/{run_id}")
        fs.create(p, True).close()

    def read_or_empty(self, table: str, schema: T.StructType) -> DataFrame:
        if self.has(table):
            return self.read(table, schema)
        return self.spark.createDataFrame([], schema)

    def write_snapshot(
        self,
        table: str,
        df: DataFrame,
        sort_by: list[str] | None = None,
        metrics: dict[str, Column] | None = None,
        keep: list[str] | None = None,
        run_id: str | None = None,
        final: Column | None = None,
    ) -> tuple[DataFrame, dict]:
        """Write ``df`` as the next snapshot of ``table``.

        Returns the snapshot read back and the ``metrics`` (aggregate columns)
        evaluated over the written rows (a count reads only file footers).
        ``keep`` names the columns written when ``df`` carries more. With ``run_id``
        other readers see the snapshot once that run commits. Rows for which ``final``
        holds are kept apart, and some row must be open; ``df`` then comes from ``read_open``.
        """
        versions = self.versions(table)
        nxt = int(versions[-1][1:7]) + 1 if versions else 1
        path = f"{self.path(table)}/v{nxt:06d}" + (f"-{run_id}" if run_id else "")
        out = df.select(*keep) if keep else df
        order = list(sort_by or [])
        if final is not None:
            out = out.withColumn(PART_COLUMN, F.when(final, "final").otherwise("open"))
            order.insert(0, PART_COLUMN)
        if order:
            out = out.sortWithinPartitions(*order)
        writer = out.write.mode("errorifexists").option("compression", COMPRESSION)
        (writer if final is None else writer.partitionBy(PART_COLUMN)).parquet(path)
        parts = self._parts(path)
        if final is not None and not parts:  # no rows, hence no file that tells the columns
            self.spark.createDataFrame([], out.drop(PART_COLUMN).schema).write.mode("append").parquet(path)
        written = self.spark.read.parquet(*parts.values() or [path])
        return written, _metrics(written, metrics)

    # append tables -----------------------------------------------------------
    def append(self, table: str, df: DataFrame, run_id: str | None = None) -> None:
        """Append rows to an append-only table.

        With ``run_id`` the rows go to that run's own folder (rewritten if the run
        is retried) and stay invisible to readers until ``commit(run_id)``; rows
        of a run that never committed, such as one cut short by a lost executor,
        are never read.
        """
        if run_id is None:
            df.write.mode("append").option("compression", COMPRESSION).parquet(self.path(table))
        else:
            df.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.path(table)}/{RUN_COLUMN}={run_id}")

    def count(self, table: str) -> int:
        """Rows of a table (0 when it does not exist); answered from file footers."""
        return self.read(table).count() if self.has(table) else 0


def _metrics(df: DataFrame, metrics: dict[str, Column] | None) -> dict:
    if not metrics:
        return {}
    row = df.agg(*[c.alias(n) for n, c in metrics.items()]).first()
    return {n: row[n] for n in metrics}


def create_star_schema(wh: Warehouse, tables=None) -> list[str]:
    """Create every warehouse table that does not exist yet, empty, with its declared
    columns; existing tables are left as they are, so this is safe to repeat.
    Returns the tables created."""
    from starweave.specs import WAREHOUSE_SPECS, spec_schema

    created = []
    for table in tables or WAREHOUSE_SPECS:
        if wh.has(table):
            continue
        empty = wh.spark.createDataFrame([], spec_schema(table))
        if table in ("etl_audit_log", "fact_orders", "fact_returns"):
            run = new_run_id("create")
            wh.append(table, empty, run)
            wh.commit(run)
        else:
            wh.write_snapshot(table, empty)
        created.append(table)
    return created
