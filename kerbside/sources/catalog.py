"""Versioned Parquet tables registered in the Spark catalog.

Parquet has no ``MERGE`` or ``UPDATE`` and a plan may not overwrite a table
it reads, so every load computes the table's next state, writes it to a new
directory and only then repoints the catalog entry.  A failed load therefore
leaves the previous version readable and unchanged, and a load may read the
table it replaces.  Table comments, column comments and governance tags are
stored in the catalog with each table, so they are read back from the
written tables rather than from code.

One database per layer (``raw``, ``staging``, ``warehouse``, ``analytics``),
optionally prefixed so that several independent warehouses can share one
session.  The root folder must be shared storage visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbside.spec import TableSpec


@dataclass(frozen=True)
class PartitionColumn:
    """A storage-only partition column: its name, comment and value expression (text)."""

    name: str
    comment: str
    value: object


@dataclass(frozen=True)
class Buckets:
    """Files of a table split by a hash of ``key`` into ``count`` buckets, so that joins on it need no shuffle of the table."""

    key: str
    count: int


LAYERS = ("raw", "staging", "warehouse", "analytics")

# Partition column of append-only tables: the load batch that brought each row.
BATCH_COLUMN = "_batch"

# Column tags live in table properties under this prefix: ``tag.<column>.<tag>``.
COLUMN_TAG_PREFIX = "tag."

# Each load writes whole tables, so their files are packed closer than by default.
PACKED = {"compression": "zstd"}


def batch_partition(value: Column) -> PartitionColumn:
    """The partition column of append-only tables, with the batch that ``value`` gives."""
    return PartitionColumn(BATCH_COLUMN, "Load batch of the row", value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop) a fresh
    temporary folder is taken and set as the checkpoint folder; on a cluster
    the setting is required, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="kerbside-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as stored in the checkpoint folder, computed once; Spark's checkpoint alone computes the last stage twice."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint()
    finally:
        kept.unpersist()


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(*parts: str) -> str:
    return ".".join(f"`{p}`" for p in parts)


class Warehouse:
    """The tables of one warehouse: a root folder plus catalog databases."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        table_tags: dict[str, str] | None = None,
        buckets: dict[str, Buckets] | None = None,
    ):
        self.spark = spark
        # How partitioned tables are bucketed; stored tables keep the buckets they have.
        self.buckets = dict(buckets or {})
        self.root = root.rstrip("/")
        self.prefix = prefix
        # Tags added to every governed table (those with a data domain), such as a cost centre.
        self.table_tags = dict(table_tags or {})
        self._rows: dict[tuple[str, str], int] = {}
        self._paths: dict[tuple[str, str], str] = {}
        # Every version folder written through this object, for drop_old_versions.
        self._versions: dict[tuple[str, str], list[str]] = {}
        self._specs: dict[tuple[str, str], TableSpec] = {}
        for layer in LAYERS:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_ident(self.database(layer))} "
                f"LOCATION {_quote(f'{self.root}/{layer}')}"
            )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str | None = None,
        table_tags: dict[str, str] | None = None,
        buckets: dict[str, Buckets] | None = None,
    ) -> Warehouse:
        """A new, empty warehouse in its own folder and databases."""
        run = uuid.uuid4().hex[:12]
        base = root or f"{shared_root(spark)}/kerbside-warehouse"
        return cls(spark, f"{base}/{run}", prefix=f"kb{run}_", table_tags=table_tags, buckets=buckets)

    def governed(self, spec: TableSpec) -> TableSpec:
        if self.table_tags and "data_domain" in spec.tags:
            return spec.with_tags(**self.table_tags)
        return spec

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return _ident(self.database(layer), table)

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def read(self, layer: str, table: str, with_partitions: bool = False) -> DataFrame:
        """The table's current rows; storage-only partition columns are hidden."""
        df = self.spark.table(self.name(layer, table))
        return df if with_partitions else df.drop(*self.storage_columns(layer, table))

    def storage_columns(self, layer: str, table: str) -> list[str]:
        """The columns a table is partitioned by, which serve storage alone, as the catalog has them."""
        # Each loaded batch asks this often; unlike listColumns, DESCRIBE runs no Spark job.
        names = [r["col_name"] for r in self.spark.sql(f"DESCRIBE TABLE {self.name(layer, table)}").collect()]
        if "# Partition Information" not in names:
            return []
        after = names[names.index("# Partition Information") + 1 :]
        return [n for n in after if n and not n.startswith("#")]

    def rows(self, layer: str, table: str) -> int | None:
        """Rows written by the last load of a table in this session, if known."""
        return self._rows.get((layer, table))

    def write(
        self,
        layer: str,
        spec: TableSpec,
        df: DataFrame,
        partition: PartitionColumn | None = None,
        in_buckets: bool = False,
    ) -> int:
        """Write ``df`` as the next version of the table; returns the rows written.

        The row count comes from an observation on the write itself, so the
        data is scanned once.  Tags are validated before anything is written.
        ``partition`` adds a storage-only partition column (hidden by
        :meth:`read`), so that later loads can replace single partitions.
        ``in_buckets`` tells that each task of ``df`` holds whole buckets, as
        after a join with the bucketed table, which spares a shuffle.
        """
        spec = self.governed(spec)
        spec.validate()
        path = f"{self.root}/{layer}/{spec.name}/v-{uuid.uuid4().hex[:12]}"
        seen = Observation(f"rows_{spec.name}")
        if partition is not None and partition.name in df.columns:  # the rows keep their partitions
            writer = df.select(*[spec.cast(c, df[c.name]) for c in spec.columns], partition.name)
        else:
            writer = df if spec.matches(df) else spec.conform(df)
            if partition is not None:
                writer = writer.withColumn(partition.name, partition.value)
        buckets = self._buckets(layer, spec.name) if partition is not None else None
        self._save(layer, spec.name, writer.observe(seen, F.count(F.lit(1)).alias("rows")), path, partition, buckets, in_buckets)
        self._register(layer, spec, path, partition, buckets)
        rows = int(seen.get["rows"])
        self._rows[(layer, spec.name)] = rows
        self._paths[(layer, spec.name)] = path
        self._versions.setdefault((layer, spec.name), []).append(path)
        self._specs[(layer, spec.name)] = spec
        return rows

    def bucketed(self, layer: str, table: str) -> bool:
        """Whether a stored table is split into buckets."""
        return self._buckets(layer, table) is not None

    def _buckets(self, layer: str, table: str) -> Buckets | None:
        """The buckets of a stored table, or those that a new one shall have."""
        if not self.exists(layer, table):
            return self.buckets.get(table)
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        found = {r["col_name"]: r["data_type"] for r in rows}
        count = int(found.get("Num Buckets", 0))
        return Buckets(found["Bucket Columns"].strip("[]`"), count) if count > 0 else None

    def _save(
        self,
        layer: str,
        table: str,
        rows: DataFrame,
        path: str,
        partition: PartitionColumn | None,
        buckets: Buckets | None = None,
        in_buckets: bool = False,
    ) -> None:
        """Write ``rows`` to a new folder, partitioned and bucketed as asked."""
        if buckets is None:
            writer = rows.write.mode("errorifexists").options(**PACKED)
            (writer.partitionBy(partition.name) if partition else writer).parquet(path)
            return
        # Spark writes buckets only for a table, so the files get an entry of their own for a moment.
        files = self.name(layer, f"{table}__files")
        self.spark.sql(f"DROP TABLE IF EXISTS {files}")
        whole = rows if in_buckets else rows.repartition(buckets.count, buckets.key)
        writer = whole.write.partitionBy(partition.name).bucketBy(buckets.count, buckets.key).sortBy(buckets.key)
        writer.options(path=path, **PACKED).format("parquet").saveAsTable(files)
        self.spark.sql(f"DROP TABLE {files}")

    def replace_partitions(
        self, layer: str, spec: TableSpec, df: DataFrame, partition: PartitionColumn, touched: list[str]
    ) -> int:
        """Replace the ``touched`` partitions of a partitioned table with the rows of ``df``.

        ``df`` holds the complete next contents of those partitions.  It is
        written to a new folder first; then each touched partition is
        repointed to its new folder, added, or dropped when it is now empty.
        Other partitions are not read or rewritten.
        """
        spec = self.governed(spec)
        ident = self.name(layer, spec.name)
        data = df if spec.matches(df) else spec.conform(df)
        path = f"{self.root}/{layer}/{spec.name}/p-{uuid.uuid4().hex[:12]}"
        seen = Observation(f"parts_{spec.name}")
        rows = data.withColumn(partition.name, partition.value).observe(
            seen, F.count(F.lit(1)).alias("rows"), F.collect_set(partition.name).alias("parts")
        )
        self._save(layer, spec.name, rows, path, partition, self._buckets(layer, spec.name))
        written = set(seen.get["parts"] or [])
        existing = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {ident}").collect()}
        for value in touched:
            part = f"{partition.name}={value}"
            spec_sql = f"PARTITION ({partition.name} = {_quote(value)})"
            if value in written and part in existing:
                self.spark.sql(f"ALTER TABLE {ident} {spec_sql} SET LOCATION {_quote(f'{path}/{part}')}")
            elif value in written:
                self.spark.sql(f"ALTER TABLE {ident} ADD {spec_sql} LOCATION {_quote(f'{path}/{part}')}")
            elif part in existing:
                self.spark.sql(f"ALTER TABLE {ident} DROP {spec_sql}")
        self.spark.sql(f"REFRESH TABLE {ident}")
        self._rows.pop((layer, spec.name), None)
        self._paths.pop((layer, spec.name), None)
        return int(seen.get["rows"])

    def drop_old_versions(self, layer: str, table: str) -> None:
        """Delete the superseded versions of an unpartitioned table that this object wrote.

        DataFrames that still read an older version fail afterwards.
        """
        current = self._paths.get((layer, table))
        hadoop = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._versions.get((layer, table), []):
            if path != current:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(hadoop).delete(folder, True)
        self._versions[(layer, table)] = [current] if current else []

    def locations(self, layer: str, table: str) -> set[str]:
        """The folders that a table's catalog entry and its partitions point to."""
        ident, found = self.name(layer, table), set()
        parts = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {ident}").collect()] if self.storage_columns(layer, table) else []
        values = [p.split("=", 1) for p in parts]  # storage has one partition column at most
        for which in ("", *(f" PARTITION (`{column}` = {_quote(value)})" for column, value in values)):
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {ident}{which}").collect()
            found |= {r["data_type"] for r in rows if r["col_name"] == "Location"}
        return found

    def superseded(self) -> list[str]:
        """Folders of earlier table versions that no catalog entry points to any more, whichever process wrote them.

        They serve readers that started before the table changed.  This only
        lists them; delete them with the storage's own tools or a lifecycle
        rule once such readers are done.
        """
        hadoop, jvm = self.spark.sparkContext._jsc.hadoopConfiguration(), self.spark._jvm
        used: set[str] = set()
        for layer in LAYERS:
            tables = self.spark.catalog.listTables(self.database(layer))
            for t in tables:
                if t.tableType != "VIEW":
                    used |= self.locations(layer, t.name)
        folders: list[str] = []
        for kind in ("[vpb]-*", "batches/*"):
            pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{{{','.join(LAYERS)}}}/*/{kind}")
            folders += [f.getPath().toUri().getPath() for f in pattern.getFileSystem(hadoop).globStatus(pattern) or []]
        used = {jvm.org.apache.hadoop.fs.Path(u).toUri().getPath() for u in used}
        return sorted(f for f in folders if not any(u == f or u.startswith(f"{f}/") for u in used))

    def append(self, layer: str, spec: TableSpec, df: DataFrame, batch: str) -> int | None:
        """Append ``df`` as load batch ``batch`` of a batch-partitioned table.

        The batch is written to its own folder and only then registered as a
        partition, so readers never see half a batch.  A batch id that is
        already registered is skipped (returns None): replaying a batch
        changes nothing.  Returns the rows appended.
        """
        spec = self.governed(spec)
        ident = self.name(layer, spec.name)
        table_root = self.create_batched(layer, spec)
        if self.has_batch(layer, spec.name, batch):
            return None
        path = f"{table_root}/{BATCH_COLUMN}={batch}-{uuid.uuid4().hex[:8]}"
        seen = Observation(f"rows_{spec.name}_{batch}")
        (df if spec.matches(df) else spec.conform(df)).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(**PACKED).parquet(path)
        self.spark.sql(
            f"ALTER TABLE {ident} ADD PARTITION ({BATCH_COLUMN} = {_quote(batch)}) LOCATION {_quote(path)}"
        )
        self.spark.sql(f"REFRESH TABLE {ident}")
        rows = int(seen.get["rows"])
        if (layer, spec.name) in self._rows:
            self._rows[(layer, spec.name)] += rows
        return rows

    def write_batches(self, layer: str, table: str, df: DataFrame, by: str) -> str:
        """Write ``df`` into one folder per value of ``by``, for :meth:`add_batches`; returns the folder above them."""
        path = f"{self.root}/{layer}/{table}/b-{uuid.uuid4().hex[:12]}"
        df.withColumn(BATCH_COLUMN, F.col(by)).write.options(**PACKED).partitionBy(BATCH_COLUMN).parquet(path)
        return path

    def add_batches(self, layer: str, table: str, path: str, batches: list[str]) -> None:
        """Make the named batches under ``path`` part of the table; batches it already has stay as they are."""
        if batches:
            ident = self.name(layer, table)
            parts = (f"PARTITION ({BATCH_COLUMN} = {_quote(b)}) LOCATION {_quote(f'{path}/{BATCH_COLUMN}={b}')}" for b in batches)
            self.spark.sql(f"ALTER TABLE {ident} ADD IF NOT EXISTS {' '.join(parts)}")
            self.spark.sql(f"REFRESH TABLE {ident}")
            self._rows.pop((layer, table), None)

    def create_batched(self, layer: str, spec: TableSpec) -> str:
        """Create an empty batch-partitioned table unless it exists; returns its folder.

        A table that was written whole becomes batch-partitioned, its rows forming one batch.
        """
        spec = self.governed(spec)
        spec.validate()
        table_root = f"{self.root}/{layer}/{spec.name}/batches"
        self._specs[(layer, spec.name)] = spec
        if self.exists(layer, spec.name):
            if BATCH_COLUMN not in self.storage_columns(layer, spec.name):
                self.write(layer, spec, self.read(layer, spec.name), batch_partition(F.lit("earlier")))
        else:
            cols = ", ".join(f"`{c.name}` {c.type} COMMENT {_quote(c.comment)}" for c in spec.columns)
            self.spark.sql(
                f"CREATE TABLE {self.name(layer, spec.name)} ({cols}, "
                f"`{BATCH_COLUMN}` string COMMENT {_quote('Load batch of the row')}) "
                f"USING parquet PARTITIONED BY ({BATCH_COLUMN}) COMMENT {_quote(spec.comment)} "
                f"TBLPROPERTIES ({self._properties(spec)}) LOCATION {_quote(table_root)}"
            )
            self._rows[(layer, spec.name)] = 0
        return table_root

    def has_batch(self, layer: str, table: str, batch: str) -> bool:
        return self.exists(layer, table) and batch in self.batches(layer, table)

    def batches(self, layer: str, table: str) -> list[str]:
        """The load batches of a batch-partitioned table, in order."""
        parts = self.spark.sql(f"SHOW PARTITIONS {self.name(layer, table)}").collect()
        return sorted(r[0].removeprefix(f"{BATCH_COLUMN}=") for r in parts)

    def snapshot(self, layer: str, table: str) -> DataFrame:
        """The table's current version, pinned: later loads of the table do not change it."""
        path = self._paths.get((layer, table))
        if path is None:
            return self.read(layer, table)
        return self.spark.read.schema(self.read(layer, table).schema).parquet(path)

    def _register(
        self, layer: str, spec: TableSpec, path: str, partition: PartitionColumn | None, buckets: Buckets | None = None
    ) -> None:
        ident = self.name(layer, spec.name)
        if partition is None and self.exists(layer, spec.name) and not self._partitioned(ident):
            self.spark.sql(f"ALTER TABLE {ident} SET LOCATION {_quote(path)}")
            self.spark.sql(f"ALTER TABLE {ident} SET TBLPROPERTIES ({self._properties(spec)})")
            self.spark.sql(f"REFRESH TABLE {ident}")
            return
        # A partitioned table's partitions each point at their own folder, so a
        # full rewrite makes a new (external) table entry, which then takes the old one's name.
        new = self.name(layer, f"{spec.name}__next")
        self.spark.sql(f"DROP TABLE IF EXISTS {new}")
        cols = ", ".join(f"`{c.name}` {c.type} COMMENT {_quote(c.comment)}" for c in spec.columns)
        parts = ""
        if partition is not None:
            cols += f", `{partition.name}` string COMMENT {_quote(partition.comment)}"
            parts = f"PARTITIONED BY ({partition.name}) "
        if buckets is not None:
            parts += f"CLUSTERED BY (`{buckets.key}`) SORTED BY (`{buckets.key}`) INTO {buckets.count} BUCKETS "
        self.spark.sql(
            f"CREATE TABLE {new} ({cols}) USING parquet {parts}"
            f"COMMENT {_quote(spec.comment)} "
            f"TBLPROPERTIES ({self._properties(spec)}) LOCATION {_quote(path)}"
        )
        if partition is not None:
            self.spark.sql(f"ALTER TABLE {new} RECOVER PARTITIONS")
        self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        self.spark.sql(f"ALTER TABLE {new} RENAME TO {ident}")

    def _partitioned(self, ident: str) -> bool:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").collect()
        return any(r[0] == "# Partition Information" for r in rows)

    @staticmethod
    def _properties(spec: TableSpec) -> str:
        props = dict(spec.tags)
        for c in spec.columns:
            for tag, value in c.tags.items():
                props[f"{COLUMN_TAG_PREFIX}{c.name}.{tag}"] = value
        props.setdefault("kerbside.table", spec.name)
        return ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in sorted(props.items()))

    def publish_view(self, layer: str, spec: TableSpec, query: str) -> DataFrame:
        """Create or replace a logical view with view and column comments and tags."""
        spec = self.governed(spec)
        spec.validate()
        cols = ", ".join(f"`{c.name}` COMMENT {_quote(c.comment)}" for c in spec.columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, spec.name)} ({cols}) "
            f"COMMENT {_quote(spec.comment)} TBLPROPERTIES ({self._properties(spec)}) AS {query}"
        )
        return self.read(layer, spec.name)

    def properties(self, layer: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def comments(self, layer: str, table: str) -> tuple[str | None, dict[str, str | None]]:
        """The table comment and each column's comment, as stored in the catalog; storage columns are left out."""
        db = self.database(layer)
        table_comment = self.spark.catalog.getTable(f"{db}.{table}").description
        cols = {c.name: c.description for c in self.spark.catalog.listColumns(f"{db}.{table}") if not c.isPartition}
        return table_comment, cols
