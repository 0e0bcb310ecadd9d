"""Parquet tables that change in commits, a few partitions at a time.

Rows lie in ``data/write=<id>/<partition>=<value>``.  A commit writes one row to ``commits/version=<n>``:
the partition folders that hold the table from then on.  Spark renames that row's one file into
place when it is complete, so readers see a change whole or not at all, and a
reader of an earlier version keeps its files.  Only partitions that a change touches are written.

Small changes can be appended first and folded into their partitions later (``upkeep``).  Each
commit records how far its input was applied, which upkeep leaves as it is.  One writer at a
time is assumed; a second one fails when it commits a version that exists.  Folders that no version needs any more are left for the owner to retire.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "base array<string>, changes array<string>, rejected array<string>, progress long"
# Partition that takes rows which the table can't hold.
REJECTED = "rejected"
# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """Partition folders of the table, of changes not yet folded in, and of rejected rows, and the last input applied."""

    version: int = 0
    base: tuple[str, ...] = ()
    changes: tuple[str, ...] = ()
    rejected: tuple[str, ...] = ()
    progress: int | None = None


@dataclass
class VersionedTable:
    """A table of ``schema`` at ``path``, partitioned by the column ``partition`` of that schema.

    ``order`` names further columns that only appended changes have, which tell which change is newer.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    order: str = ""
    _own: Version | None = field(default=None, init=False)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def current(self) -> Version:
        """The last committed version; version 0 is the empty table.  After a commit of its own, an object keeps to that one."""
        if self._own:
            return self._own
        commits = self.spark.read.schema(COMMITS)
        try:
            files = commits.parquet(f"{self.path}/commits").inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Version()
        number = max(int(re.search(r"/version=(\d+)/", file)[1]) for file in files)
        row = commits.parquet(f"{self.path}/commits/version={number}").first()
        return Version(number, tuple(row.base), tuple(row.changes), tuple(row.rejected), row.progress)

    def _commit(self, version: Version) -> Version:
        new = replace(version, version=version.version + 1)
        row = self.spark.range(1, numPartitions=1).select(F.from_json(F.lit(json.dumps(asdict(new))), COMMITS).alias("row"))
        row.select("row.*").write.parquet(f"{self.path}/commits/version={new.version}")
        self._own = new
        return new

    def _write(self, rows: DataFrame) -> tuple[str, ...]:
        """Writes rows by partition and returns the folders; busy partitions get several files, by size."""
        folder = f"write={uuid.uuid4().hex[:12]}"
        rows.hint("rebalance", self.partition).write.partitionBy(self.partition).parquet(f"{self.path}/data/{folder}")
        written = self.spark.read.schema(rows.schema).parquet(f"{self.path}/data/{folder}").inputFiles()
        return tuple(sorted({re.search(rf"{folder}/[^/]+(?=/[^/]+$)", unquote(file))[0] for file in written}))

    def _read(self, folders: Collection[str], more: str = "") -> DataFrame:
        schema = self.schema + (f", {more}" if more else "")
        if not folders:
            return self.spark.createDataFrame([], schema)
        names = StructType.fromDDL(schema).names
        data = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return data.parquet(*[f"{self.path}/data/{folder}" for folder in folders]).select(*names)

    def read(self, version: Version | None = None) -> DataFrame:
        """The table without appended changes; ``merged`` has those too."""
        return self._read((version or self.current()).base)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Rows of some of the partition folders that a version names, with the ``write`` that each folder's name begins with."""
        return self._read(folders, "write string")

    @staticmethod
    def write_and_value(folder: str) -> tuple[str, str | None]:
        """The write that made a partition folder, and the partition that it holds."""
        write, value = (part.partition("=")[2] for part in folder.split("/"))
        return write, None if value == NULL_PARTITION else unquote(value)

    def rejected(self) -> DataFrame:
        return self._read(self.current().rejected, self.order)

    def replace_partitions(self, rows: DataFrame, partitions: Collection[str] | None = None) -> Version:
        """Commits ``rows`` in place of the given partition folders of the table, or of the whole table."""
        now = self.current()
        stay = () if partitions is None else tuple(f for f in now.base if f not in set(partitions))
        return self._commit(replace(now, base=stay + self._write(rows.select(*self.columns))))

    def append(self, rows: DataFrame, progress: int | None = None) -> Version:
        """Commits changes (table columns and ``order`` columns) to be folded in later; without rows, only ``progress``."""
        now = self.current()
        folders = self._write(rows.select(*self.columns, *StructType.fromDDL(self.order).names))
        bad = tuple(f for f in folders if f.endswith(f"={REJECTED}"))
        return self._commit(replace(now, changes=now.changes + tuple(f for f in folders if f not in bad),
                                    rejected=now.rejected + bad, progress=now.progress if progress is None else progress))

    def merged(self, merge: Callable[[DataFrame], DataFrame], version: Version | None = None) -> DataFrame:
        """The table with all changes applied.  ``merge`` gets rows and changes of whole partitions together;
        rows of the table have null ``order`` columns."""
        now = version or self.current()
        touched, rest = self._touched(now)
        return self._read(rest).unionByName(self._merge(merge, touched, now)) if now.changes else self._read(rest)

    def upkeep(self, merge: Callable[[DataFrame], DataFrame]) -> Version:
        """Folds appended changes into their partitions; other partitions keep their files.  Without changes, nothing happens."""
        now = self.current()
        if not now.changes:
            return now
        touched, rest = self._touched(now)
        return self._commit(replace(now, base=rest + self._write(self._merge(merge, touched, now)), changes=()))

    def _touched(self, now: Version) -> tuple[tuple[str, ...], tuple[str, ...]]:
        changed = {folder.split("/")[1] for folder in now.changes}
        return (tuple(f for f in now.base if f.split("/")[1] in changed), tuple(f for f in now.base if f.split("/")[1] not in changed))

    def _merge(self, merge: Callable[[DataFrame], DataFrame], touched: Collection[str], now: Version) -> DataFrame:
        changes = self._read(now.changes, self.order)
        return merge(self._read(touched).unionByName(changes, allowMissingColumns=True)).select(*self.columns)
