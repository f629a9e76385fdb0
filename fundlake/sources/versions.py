"""Tables kept in versions, each made of parts that later versions share.

A version is one small JSON file that lists, for every table, its schema and the folders
that hold its parts.  Changing a table writes folders for the changed parts only; the new
version lists these beside the unchanged ones.  The file is renamed into place last, so
readers see either the old or the new version of all tables, a stop before that moment
leaves the old version as it was, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.session import join_path

PART = "_part"


@dataclass(frozen=True)
class Table:
    """The schema of a table, and the folder of each part by the part's name."""

    schema: str
    parts: dict[str, str]

    def replace(self, others: Table, gone: Callable[[str], bool] = lambda part: False) -> Table:
        """This table without the ``gone`` parts, and with the parts of ``others``."""
        kept = {k: p for k, p in self.parts.items() if not gone(k)}
        return Table(others.schema, kept | others.parts)


@dataclass(frozen=True)
class Version:
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)


class VersionedTables:
    """The versions below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._versions = join_path(root, "_versions")

    def _path(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def numbers(self) -> list[int]:
        """All versions, oldest first."""
        path, files = self._path(self._versions)
        if not files.exists(path):
            return []
        names = [s.getPath().getName() for s in files.listStatus(path)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit())

    def version(self, number: int | None = None) -> Version:
        """The given version, or the newest; an empty one where there is none yet."""
        number = number if number is not None else max(self.numbers(), default=0)
        if not number:
            return Version()
        text = self.spark.read.text(join_path(self._versions, f"{number:08d}.json"), wholetext=True).first()[0]
        return Version(number, {name: Table(**t) for name, t in json.loads(text).items()})

    def commit(self, base: Version, tables: dict[str, Table]) -> Version:
        """Publish ``base`` with ``tables`` changed as the next version."""
        new = Version(base.number + 1, base.tables | tables)
        text = json.dumps({name: {"schema": t.schema, "parts": t.parts} for name, t in new.tables.items()})
        target, files = self._path(join_path(self._versions, f"{new.number:08d}.json"))
        draft, _ = self._path(join_path(self._versions, f"_{uuid.uuid4().hex}"))
        stream = files.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"version {new.number} was published by another writer")
        return new

    def write(self, name: str, df: DataFrame, part: F.Column | None = None, label: str = "") -> Table:
        """Write ``df`` as new parts of table ``name``, one for each value of ``part``.

        Parts are named ``value/label``.  Large parts are written by several tasks.
        """
        path = join_path(self.root, name, uuid.uuid4().hex[:12])
        if part is None:
            df.write.parquet(path)
            return Table(df.schema.json(), {f"/{label}": path})
        df.withColumn(PART, part.cast("string")).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        folder, files = self._path(path)
        found = [s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()]
        return Table(df.schema.json(), {f"{n.partition('=')[2]}/{label}": join_path(path, n) for n in found})

    def read(self, table: Table, wanted: Callable[[str], bool] = lambda value: True) -> DataFrame:
        """The rows of ``table``, from the parts whose value is ``wanted`` only."""
        schema = T.StructType.fromJson(json.loads(table.schema))
        paths = [p for k, p in table.parts.items() if wanted(k.partition("/")[0])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
