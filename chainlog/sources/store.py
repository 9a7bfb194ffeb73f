"""The store: Parquet tables under one root, with a small commit log per table.

Every table lives in ``<root>/<name>/``.  Its ``_log`` folder holds one JSON
line per commit, written by Spark, giving the table's schema and the data
folder readers should use; the commit with the highest sequence number is
current.  These kinds of writes exist:

* ``append``: new files in the table's one data folder, optionally
  partitioned by ``block_chunk``.  New columns are added to the schema;
  files written before them read NULL there.
* ``publish``: a complete new snapshot in a fresh folder.  Readers keep
  seeing the previous snapshot until the commit line is written, so a
  failed refresh leaves the old contents.
* ``commit_parts``: some parts of a table that is parted by a hash of its key,
  written to a fresh folder.  The commit names the folder of every part, so a
  small change writes little and readers of earlier commits lose nothing.
* ``compact``: the current rows rewritten into a fresh folder, for tables
  that many small appends have fragmented.

No write deletes or overwrites anything; ``remove_superseded`` drops folders
that the same store object wrote and that a later commit has replaced.  So a
job that dies part-way can be rerun: appends are made idempotent by the callers' anti joins on the key, or
by ``append_unseen`` where rows have none.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

CHUNK = "block_chunk"
PART = "part"
BLOCKS_PER_CHUNK = 100_000

#: Files below the first size are worth merging; merged files have about the second, in bytes.
SMALL_FILE = 64 << 20
FULL_FILE = 256 << 20


def work_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Only a local session with no such setting gets a folder of its own, as
    tests do; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="chainlog-")
    sc.setCheckpointDir(folder)
    return folder


def with_chunk(df: DataFrame) -> DataFrame:
    """Add ``block_chunk = block_number div 100000``, rounded down."""
    return df.withColumn(CHUNK, F.floor(F.col("block_number") / F.lit(BLOCKS_PER_CHUNK)).cast("long"))


class Store:
    """Tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commits made through this object; one writer per store is assumed.
        self._known: dict[str, dict] = {}
        # True while every table there is was made through this object.
        self._complete = False
        # Data folders written through this object, oldest first.
        self._made: dict[str, list[str]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Store":
        """An empty store in a new folder under the session's shared work folder."""
        store = cls(spark, f"{work_dir(spark)}/chainlog-{label}-{uuid.uuid4().hex[:12]}")
        store._complete = True
        return store

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_folder(self, name: str, kind: str) -> str:
        """The name of a fresh data folder for a table, noted as this object's own."""
        return self._own(name, f"{kind}-{uuid.uuid4().hex[:12]}")

    def _own(self, name: str, folder: str) -> str:
        self._made.setdefault(name, []).append(folder)
        return folder

    def _log(self, name: str) -> str:
        return f"{self.path(name)}/_log"

    def meta(self, name: str) -> dict | None:
        """The current commit of a table, or None when it does not exist."""
        if name in self._known:
            return self._known[name]
        if self._complete:
            return None
        try:
            lines = self.spark.read.text(self._log(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        latest = (
            lines.select(F.get_json_object("value", "$.seq").cast("long").alias("seq"), "value")
            .orderBy(F.col("seq").desc())
            .limit(1)
            .collect()
        )
        return json.loads(latest[0].value) if latest else None

    def forget(self, name: str) -> None:
        """Drop the remembered commit of a table another writer may have changed."""
        self._known.pop(name, None)
        self._complete = False

    def exists(self, name: str) -> bool:
        return self.meta(name) is not None

    def schema(self, name: str) -> StructType | None:
        m = self.meta(name)
        return StructType.fromJson(m["schema"]) if m else None

    def read(self, name: str) -> DataFrame:
        """The current rows; a partitioned table carries ``block_chunk`` last.

        Every file in the table's current data folder is read, including files
        of an append whose commit line was never written: a replayed batch
        then finds those keys stored and does not add them twice.
        """
        m = self.meta(name)
        if m is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        schema = StructType.fromJson(m["schema"])
        if "places" in m:
            return self.read_parts(name, range(m["parts"]), schema)
        if m.get("partitioned"):
            schema = StructType(schema.fields + [StructField(CHUNK, LongType())])
        data = f"{self.path(name)}/{m['data']}"
        reader = self.spark.read.schema(schema)
        if m.get("partitioned"):
            reader = reader.option("basePath", data)
        try:
            return reader.parquet(data)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _commit(self, name: str, schema: StructType, data: str, partitioned: bool, **extra) -> None:
        previous = self.meta(name)
        kept = {k: previous[k] for k in ("rows", "max_block") if previous and k in previous}
        record = {
            "seq": (previous["seq"] + 1) if previous else 0,
            "schema": schema.jsonValue(),
            "data": data,
            "partitioned": partitioned,
            **kept,
            **extra,
        }
        line = self.spark.createDataFrame([(json.dumps(record),)], "value string")
        line.coalesce(1).write.mode("append").text(self._log(name))
        self._known[name] = record

    def create(self, name: str, schema: StructType, partitioned: bool) -> None:
        """Create an empty table with a schema, unless it exists."""
        if not self.exists(name):
            self._commit(name, schema, self._own(name, "data"), partitioned)

    def evolve(self, name: str, batch_schema: StructType) -> StructType:
        """The table schema after adding the batch's unseen columns, in the batch's order."""
        current = self.schema(name)
        if current is None:
            return StructType([f for f in batch_schema.fields if f.name != CHUNK])
        known = {f.name for f in current.fields}
        added = [f for f in batch_schema.fields if f.name not in known and f.name != CHUNK]
        return StructType(current.fields + added)

    def stats(self, name: str) -> tuple[int, int]:
        """(rows, highest block_number) the appends stored; (0, 0) for a missing table.

        Both are recorded by every append.  An append that died left its table
        marked ``counting``; the figures then come from the files themselves.
        """
        m = self.meta(name)
        if m is None:
            return 0, 0
        if not m.get("counting"):
            return m.get("rows", 0), m.get("max_block", 0)
        stored = self.read(name)
        top = F.max("block_number") if "block_number" in stored.columns else F.lit(0)
        got = stored.agg(F.count(F.lit(1)).alias("n"), top.alias("m")).first()
        return got.n, got.m or 0

    def _as_stored(self, name: str, batch: DataFrame) -> tuple[StructType, DataFrame]:
        """The table's schema with the batch's new columns, and the batch cast to it."""
        batch = batch.drop(CHUNK)
        schema = self.evolve(name, batch.schema)
        types = {f.name: f.dataType for f in schema.fields}
        return schema, batch.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in batch.columns])

    def append(self, name: str, batch: DataFrame, partitioned: bool = True) -> int:
        """Append a batch as it is: shared columns cast to the stored types, new ones added.

        Returns the number of rows written.  Callers remove keys that are
        already stored.  The table is marked ``counting`` while its files are
        written; the commit that follows holds the running row count and
        highest block, observed as the rows were written.
        """
        schema, out = self._as_stored(name, batch)
        if partitioned:
            out = with_chunk(out).hint("rebalance", CHUNK)
        seen = Observation()
        top = F.max("block_number") if "block_number" in out.columns else F.max(F.lit(0))
        out = out.observe(seen, F.count(F.lit(1)).alias("n"), top.alias("m"))
        previous = self.meta(name)
        folder = previous["data"] if previous else self._own(name, "data")
        recount = bool(previous and previous.get("counting"))
        # Committed before any file is written: new columns never hide a value, and a crash shows.
        self._commit(name, schema, folder, partitioned, counting=True)
        writer = out.write.mode("append")
        if partitioned:
            writer = writer.partitionBy(CHUNK)
        writer.parquet(f"{self.path(name)}/{folder}")
        added, highest = seen.get.get("n") or 0, seen.get.get("m") or 0
        if recount:
            rows, top_block = self.stats(name)
        else:
            before = previous or {}
            rows, top_block = before.get("rows", 0) + added, max(before.get("max_block", 0), highest)
        self._commit(name, schema, folder, partitioned, rows=rows, max_block=top_block)
        return added

    def append_unseen(self, name: str, batch: DataFrame) -> int:
        """Append the rows of a batch without a key that the table lacks, so that a replay adds nothing.

        Rows compare whole, as often as they occur: repeats within one batch
        are all kept.
        """
        if self.exists(name):
            schema, rows = self._as_stored(name, batch)
            stored = self.read(name)

            def whole(df: DataFrame) -> DataFrame:
                return df.select(
                    *[F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
                )

            batch = whole(rows).exceptAll(whole(stored))
        return self.append(name, batch, partitioned=False)

    def files(self, name: str, folder: str = "") -> DataFrame:
        """Path, bytes and ``block_chunk`` (NULL without partitions) of a table's data files, or those of one folder."""
        reader = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        chunk = F.regexp_extract("path", f"/{CHUNK}=(-?[0-9]+)/", 1)
        found = reader.load(f"{self.path(name)}/{folder}")
        return found.select("path", "length", F.nullif(chunk, F.lit("")).cast("long").alias(CHUNK))

    def fragmented(self, name: str) -> bool:
        """Whether a partitioned table has a block chunk with several small files."""
        m = self.meta(name)
        if not m or not m.get("partitioned") or not self.stats(name)[0]:
            return False
        small = self.files(name, m["data"]).where(F.col("length") < SMALL_FILE)
        return not small.groupBy(CHUNK).count().where("count > 1").isEmpty()

    def compact(self, name: str) -> str:
        """Rewrite a table's current rows into a fresh folder and make it current.

        Appends leave small files; a partitioned table gets one file per block
        chunk, or as many of full size as the chunk fills.  The old folder
        stays, so readers holding it are not disturbed; later appends go to
        the new one.
        """
        m = self.meta(name)
        if m is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        rows = self.read(name)
        folder = self.new_folder(name, "compact")
        writer = rows.write
        if m.get("partitioned"):
            parts = self.files(name, m["data"]).groupBy(CHUNK).agg(F.greatest(F.lit(1), F.floor(F.sum("length") / FULL_FILE)).alias("parts"))
            # One row for every 100,000 blocks of the chain.
            dealt = rows.join(F.broadcast(parts), CHUNK, "left").withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.col("parts")))
            writer = dealt.repartition(CHUNK, "part").select(*rows.columns).write.partitionBy(CHUNK)
        writer.mode("errorifexists").parquet(f"{self.path(name)}/{folder}")
        self._commit(name, StructType.fromJson(m["schema"]), folder, bool(m.get("partitioned")))
        return folder

    def remove_superseded(self, name: str, keep: int = 0) -> int:
        """Delete a table's data folders that this object wrote and that are no longer current.

        The latest ``keep`` of them stay for readers that opened them before
        the last commit.  Folders written by other runs are never touched.
        Returns the number of folders deleted.
        """
        m = self.meta(name) or {}
        current = {m.get("data"), *m.get("places", {}).values()}
        old = [f for f in self._made.get(name, []) if f not in current]
        gone = old[: len(old) - keep] if keep else old
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for folder in gone:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{folder}")
            path.getFileSystem(conf).delete(path, True)
            self._made[name].remove(folder)
        return len(gone)

    def publish(self, name: str, df: DataFrame, partition_by: str | None = None, **extra) -> str:
        """Write a complete snapshot in a new folder, then make it current."""
        folder = self.new_folder(name, "snapshot")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path(name)}/{folder}")
        schema = StructType([f for f in df.schema.fields if f.name != partition_by])
        self._commit(name, schema, folder, partitioned=partition_by == CHUNK, **extra)
        return folder

    def commit_snapshot(self, name: str, schema: StructType, folder: str, **extra) -> None:
        """Make an already written snapshot folder of ``name`` current."""
        self._commit(name, schema, folder, partitioned=False, **extra)

    def parts(self, name: str) -> int:
        """Into how many parts a table is cut; 0 if it is not."""
        return (self.meta(name) or {}).get("parts", 0)

    def read_parts(self, name: str, parts: Iterable[int], schema: StructType) -> DataFrame:
        """The rows of some parts of a table."""
        places = self.meta(name)["places"]
        paths = [f"{self.path(name)}/{places[str(p)]}/{PART}={p}" for p in parts if str(p) in places]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit_parts(self, name: str, schema: StructType, folder: str, replaced: Iterable[int], filled: Iterable[int], parts: int) -> None:
        """Make the ``replaced`` ones of all ``parts`` current as ``folder`` holds them; those not ``filled`` have no rows."""
        m = self.meta(name) or {}
        places = dict(m.get("places", {})) if m.get("parts") == parts else {}
        for p in replaced:
            places.pop(str(p), None)
        places |= {str(p): folder for p in filled}
        self._commit(name, schema, folder, partitioned=False, parts=parts, places=places)

    overwrite = publish
