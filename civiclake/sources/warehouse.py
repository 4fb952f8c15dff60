"""Stored tables of the warehouse.

Layout under one root folder (a shared, cluster-visible path):

* ``bronze/permit_records`` - the raw table, partitioned by ``_batch_id``.
  Loading a batch overwrites exactly that batch's partition, so a replayed
  load replaces its rows instead of appending them twice.
* ``silver/<table>`` - insert-only tables.  Each load writes its new rows
  into its own ``load=<id>`` sub-folder; reading the table reads every
  sub-folder.  A re-run of the same load overwrites only its own folder.
* ``control/loaded_runs`` - run ids marked done after all tables were
  written.
* ``control/ended_loads`` - loads that one job wrote together and that have ended.
  Other loads have a ``_SUCCESS`` file in their folder.
* ``control/replaced_loads`` - which load folders others have replaced.  One
  file is added for each replacement, so a reader sees the old folders or the
  new ones, never both.  Files of replaced loads stay until someone removes them.

A warehouse may start from seed tables (for example rows stored by an
earlier system); seeds are read-only and are unioned with what the
warehouse writes itself.
"""

from __future__ import annotations

from hashlib import md5
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from civiclake.session import run_concurrently

LOAD_COLUMN = "load"
MERGED = "merged-"  # begins the names of folders that count only once they are listed

# Tasks that list the folders of a table.  By default each folder has its own, which takes
# far longer to start than to list a folder.
LISTING_TASKS = 64

# A batch is written by tasks of at most this many records each, so one very
# large batch is spread over several writers instead of one.
RECORDS_PER_WRITE_TASK = 1_000_000


def load_batch_id() -> Column:
    """The batch that a load folder made by append_loads is for; NULL for other loads."""
    return F.nullif(F.regexp_extract(F.col(LOAD_COLUMN).cast("string"), r"^batch(\d+)$", 1), F.lit("")).cast("long")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self.published = False  # whether views over the tables exist; they need no refresh
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))

    # -- paths -------------------------------------------------------------
    def bronze_path(self) -> str:
        return f"{self.root}/bronze/permit_records"

    def silver_path(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def control_path(self, table: str) -> str:
        return f"{self.root}/control/{table}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _folders(self, pattern: str) -> list[str]:
        """Names of the folders or files that match the pattern, each after that of its folder
        (file-system metadata, fetched as one text)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(pattern)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(p) or []
        paths = self.spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(found))
        if found:
            jvm.java.lang.System.arraycopy(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found), 0, paths, 0, len(found))
        names = jvm.org.apache.hadoop.util.StringUtils.join("\n", jvm.java.util.Arrays.asList(paths))
        return sorted("/".join(name.split("/")[-2:]) for name in names.splitlines())

    def _add_lines(self, path: str, lines: list[str]) -> None:
        """Add lines to a control table as one file, which appears whole or not at all.
        Plain text has no schema to look up, so views that read it are quick to plan."""
        self.spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{path}/change={uuid4().hex}")

    def _lines(self, path: str, table: str) -> list[list[str]]:
        """The words after the table's name in its lines of a control table."""
        if not self._exists(path):
            return []
        return [line.value.split(" ")[1:] for line in self.spark.read.text(path).where(F.col("value").startswith(f"{table} ")).collect()]

    # -- raw table ---------------------------------------------------------
    def _own_bronze(self) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.bronze_path())
        except AnalysisException:
            return None
        return df.withColumn("_batch_id", F.col("_batch_id").cast("long")).select(*BRONZE_COLUMNS)  # small ids are read as int

    def own_batch_ids(self) -> list[int]:
        """Batch ids this warehouse loaded, from the raw table's partition
        folders (file-system metadata; one entry per loaded batch)."""
        return sorted(int(name.split("=", 1)[1]) for name in self._folders(f"{self.bronze_path()}/_batch_id=*"))

    def bronze(self) -> DataFrame:
        """The raw table: seed rows of batches not reloaded here, plus every
        batch this warehouse loaded.  Reloaded batches are dropped from the
        seed with a predicate on _batch_id, which reaches the seed's scan."""
        own = self._own_bronze()
        seed = self.seeds.get("permit_records")
        if seed is None:
            return own if own is not None else self.spark.createDataFrame([], BRONZE_SCHEMA)
        seed = seed.select(*BRONZE_COLUMNS)
        if own is None:
            return seed
        reloaded = self.own_batch_ids()
        if reloaded:
            seed = seed.where(~F.col("_batch_id").isin(reloaded))
        return seed.unionByName(own)

    def load_batches(self, batches: DataFrame) -> None:
        """Write whole batches into the raw table, replacing any earlier copy
        of the same _batch_id."""
        chunk = F.floor(F.col("_seq") / RECORDS_PER_WRITE_TASK)
        (
            batches.select(*BRONZE_COLUMNS)
            .repartition("_batch_id", chunk)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch_id")
            .parquet(self.bronze_path())
        )

    # -- silver tables -----------------------------------------------------
    def stored_loads(self, table: str) -> DataFrame | None:
        """The rows of every load that readers see, with the name of the load."""
        try:
            df = self.spark.read.option("basePath", self.silver_path(table)).parquet(self.silver_path(table))
        except AnalysisException:
            return None
        if LOAD_COLUMN not in df.columns:
            return None
        hidden = self._hidden_loads(table)
        if not hidden:
            return df
        seen = sorted(self._load_folders(table) - set(hidden))
        if not seen or len(hidden) <= len(seen):
            return df.where(~F.col(LOAD_COLUMN).cast("string").isin(hidden))
        return self._read_loads(table, seen)

    def _load_folders(self, table: str) -> set[str]:
        return {name.split("=", 1)[1] for name in self._folders(f"{self.silver_path(table)}/{LOAD_COLUMN}=*")}

    def _read_loads(self, table: str, loads: list[str]) -> DataFrame:
        path = self.silver_path(table)
        return self.spark.read.option("basePath", path).parquet(*[f"{path}/{LOAD_COLUMN}={load}" for load in loads])

    def _own_silver(self, table: str, schema: StructType | None, exclude_load: str | list[str] | None = None) -> DataFrame | None:
        df = self.stored_loads(table)
        if df is None:
            return None
        if exclude_load is not None:
            excluded = [exclude_load] if isinstance(exclude_load, str) else exclude_load
            df = df.where(~F.col(LOAD_COLUMN).cast("string").isin(excluded))
        cols = [c for c in df.columns if c != LOAD_COLUMN]
        if schema is not None:
            cols = [f.name for f in schema.fields]
        return df.select(*cols)

    def has_table(self, table: str) -> bool:
        return table in self.seeds or self._own_silver(table, None) is not None

    def table(self, table: str, schema: StructType | None = None, exclude_load: str | list[str] | None = None) -> DataFrame | None:
        """Seed rows plus every load's rows; None when the table does not
        exist yet.  exclude_load hides the rows of one load or several, so a load that is
        re-run after a crash compares its candidates only with what other
        loads stored and rewrites its own rows whole."""
        own = self._own_silver(table, schema, exclude_load)
        seed = self.seeds.get(table)
        if seed is not None and own is not None:
            return seed.unionByName(own.select(*seed.columns))
        return own if own is not None else seed

    def table_sql(self, table: str, columns: list[str]) -> str:
        """A query of the table's stored rows.  It names the table's folder, so
        every run of it also reads loads written after the text was made, and
        leaves out loads that were replaced by then."""
        names = ", ".join(columns)
        # Loads count unless they are listed as replaced, merged ones only if they are listed as live.
        listed = f"""SELECT collect_set(folder) FROM (
            SELECT split(value, ' ')[1] AS folder FROM text.`{self._replaced_path()}` WHERE startswith(value, '{table} ')
            GROUP BY folder HAVING bool_and(endswith(value, ' live')) = startswith(folder, '{MERGED}'))"""
        query = f"SELECT {names} FROM parquet.`{self.silver_path(table)}` WHERE array_contains(({listed}), {LOAD_COLUMN}) = startswith({LOAD_COLUMN}, '{MERGED}')"
        if not self._exists(self._replaced_path()):
            self._list_replaced([])
        if table in self.seeds:
            seed = f"seed_{table}_{md5(self.root.encode()).hexdigest()[:12]}"
            self.seeds[table].createOrReplaceTempView(seed)
            query += f" UNION ALL SELECT {names} FROM {seed}"
        return query

    # -- replacing loads ---------------------------------------------------
    def _replaced_path(self) -> str:
        return self.control_path("replaced_loads")

    def _list_replaced(self, rows: list[tuple[str, str, bool]]) -> None:
        """Add (table, folder, live), all at once for readers."""
        self._add_lines(self._replaced_path(), [f"{table} {folder} {'live' if live else 'replaced'}" for table, folder, live in rows])

    def _hidden_loads(self, table: str) -> list[str]:
        """Load folders of the table that readers must leave out: replaced ones, and
        merged ones that are not complete."""
        merged = {name.split("=", 1)[1] for name in self._folders(f"{self.silver_path(table)}/{LOAD_COLUMN}={MERGED}*")}
        entries = self._lines(self._replaced_path(), table)  # one for each load ever replaced
        return sorted({f for f, state in entries if state == "replaced"} | (merged - {f for f, state in entries if state == "live"}))

    def finished_loads(self, table: str) -> list[str]:
        """Loads of the table that have ended and that readers see."""
        marks: dict[str, set[str]] = {"_SUCCESS": set(), "_temporary": set()}
        for folder, mark in (name.split("/") for name in self._folders(f"{self.silver_path(table)}/{LOAD_COLUMN}=*/_*")):
            marks.setdefault(mark, set()).add(folder.split("=", 1)[1])
        # A listed load that is being written anew has a folder for unfinished files.
        listed = {load for (load,) in self._lines(self.control_path("ended_loads"), table)} & self._load_folders(table) - marks["_temporary"]
        return sorted((marks["_SUCCESS"] | listed) - set(self._hidden_loads(table)))

    def mark_finished(self, table: str, loads: list[str]) -> None:
        """Mark load folders as ended that one job wrote together."""
        if not loads:
            return
        Path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = Path(self.silver_path(table)).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

        def mark(some: list[str]) -> None:
            for load in some:
                fs.create(Path(f"{self.silver_path(table)}/{LOAD_COLUMN}={load}/_SUCCESS")).close()

        run_concurrently([lambda i=i: mark(loads[i::8]) for i in range(8)])

    def replace_loads(self, table: str, replaced: dict[str, str], rows: DataFrame | None = None) -> None:
        """Put new folders in the place of finished loads, all at once for readers.

        replaced maps each load to the name of the group that it goes into; each group gives
        one folder.  Its rows are those of its loads, or `rows` if given (for one group).
        New folders count only once they are complete and, where rows are just moved, hold
        the same rows as the loads they replace.  An attempt that is cut short leaves
        folders that no reader sees; the next one starts anew.
        """
        if not replaced:
            return
        run = uuid4().hex[:12]
        folders = {group: f"{MERGED}{group}-{run}" for group in set(replaced.values())}
        path = self.silver_path(table)
        stored = self._read_loads(table, list(replaced))
        target = self.spark.createDataFrame([(load, folders[group]) for load, group in replaced.items()], "old string, folder string")
        moved = stored.withColumn("old", F.col(LOAD_COLUMN).cast("string")).drop(LOAD_COLUMN).join(F.broadcast(target), "old").drop("old")
        columns = [c for c in moved.columns if c != "folder"]
        new = moved if rows is None else rows.select(*columns).withColumn("folder", F.lit(next(iter(folders.values()))))
        new.withColumnRenamed("folder", LOAD_COLUMN).hint("rebalance", LOAD_COLUMN).write.mode("append").partitionBy(LOAD_COLUMN).parquet(path)
        if rows is None:
            written = self._read_loads(table, list(folders.values())).withColumnRenamed(LOAD_COLUMN, "folder")

            def digest(df: DataFrame) -> DataFrame:
                row = F.xxhash64(*columns).cast("decimal(38,0)")
                return df.groupBy("folder").agg(F.count("*").alias("n"), F.sum(row).alias("hash"))

            if digest(moved).exceptAll(digest(written)).count():
                raise RuntimeError(f"merged folders of {table} differ from the loads they were to replace")
        self.mark_finished(table, list(folders.values()))
        self._list_replaced([(table, f, True) for f in folders.values()] + [(table, load, False) for load in replaced])

    def table_without_seed(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """Only the rows this warehouse's own loads wrote."""
        return self._own_silver(table, schema)

    def append(self, table: str, rows: DataFrame, load_id: str | list[str]) -> str:
        """Write rows as load `load_id` of the table (replacing an earlier
        attempt of the same load).  For a list of loads, the column turn of rows
        is the place of a row's load in it.  Returns the folder written."""
        if not isinstance(load_id, str):
            return self._append_in_turn(table, rows, load_id)
        path = f"{self.silver_path(table)}/{LOAD_COLUMN}={load_id}"
        rows.write.mode("overwrite").parquet(path)
        return path

    def _append_in_turn(self, table: str, rows: DataFrame, loads: list[str]) -> str:
        """Write the rows of several loads in one job, a folder each."""
        path = self.silver_path(table)

        def files() -> dict[str, set[str]]:
            found: dict[str, set[str]] = {load: set() for load in loads}
            for load, name in (f.split("/") for f in self._folders(f"{path}/{LOAD_COLUMN}=*/part-*")):
                found.get(load.split("=", 1)[1], set()).add(name)
            return found

        before = files()
        names = self.spark.createDataFrame(list(enumerate(loads)), f"turn int, {LOAD_COLUMN} string")
        named = rows.join(F.broadcast(names), "turn").drop("turn")
        named.hint("rebalance", LOAD_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_COLUMN).parquet(path)
        for load, written in files().items():
            if written and written == before[load]:  # an earlier attempt had rows, this one has none
                self.append(table, rows.drop("turn").limit(0), load)
        self.mark_finished(table, [load for load, written in files().items() if written])
        return path

    def append_loads(self, table: str, rows: DataFrame, batch_column: str) -> None:
        """Write rows as one load per batch, all in one job, for a table without loads."""
        named = rows.withColumn(LOAD_COLUMN, F.concat(F.lit("batch"), batch_column)).drop(batch_column)
        named.hint("rebalance", LOAD_COLUMN).write.partitionBy(LOAD_COLUMN).parquet(self.silver_path(table))
        self._add_lines(self.control_path("ended_loads"), [f"{table} {load}" for load in self._load_folders(table)])

    def load_rows(self, table: str, load_id: str, schema: StructType | None = None) -> DataFrame:
        """The rows one load wrote to a table."""
        path = f"{self.silver_path(table)}/{LOAD_COLUMN}={load_id}"
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def rows_in_load(self, table: str, load_id: str) -> int:
        path = f"{self.silver_path(table)}/{LOAD_COLUMN}={load_id}"
        try:
            return self.spark.read.parquet(path).count()
        except AnalysisException:
            return 0

    # -- control -----------------------------------------------------------
    def own_bronze(self) -> DataFrame | None:
        """The batches this warehouse loaded itself."""
        return self._own_bronze()

    def loaded_runs(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.control_path("loaded_runs"))
        except AnalysisException:
            return None

    def modelled_by(self) -> str | None:
        """The load that modelled the whole raw table into silver, None if none has."""
        try:
            return str(self.spark.read.parquet(self.control_path("modelled")).first()[0])
        except AnalysisException:
            return None

    def mark_modelled(self, load_id: str) -> None:
        self.spark.createDataFrame([(load_id,)], "modelled string").write.mode("overwrite").parquet(self.control_path("modelled"))

    def batches(self, batch_ids: list[int]) -> DataFrame:
        """Raw rows of the given batches; only their partitions are read."""
        return self.bronze().where(F.col("_batch_id").isin(batch_ids))

    def mark_loaded(self, runs: DataFrame) -> None:
        """Record runs as completely loaded; called after all tables are written."""
        runs.select(F.col("run_id").cast("long"), F.current_timestamp().alias("loaded_at")).write.mode(
            "append"
        ).parquet(self.control_path("loaded_runs"))
