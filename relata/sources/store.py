"""Stored tables whose contents change all at once, or not at all.

Rows are written to new folders, and no folder changes afterwards.  A small version file then
names the folders that make up every table; readers follow the latest one.  A run that is
stopped before that file appears has changed nothing, however many tables it wrote.

A table may be kept in parts, such as months.  A change then writes the parts that it
touches, and the next version names the old folders of all others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Store:
    """The tables below one folder.

    Used in a ``with`` statement, it removes on leaving what it wrote itself and no table
    needs.  Folders of earlier runs are left to their owner.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.made = spark, root.rstrip("/"), []
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def __enter__(self) -> Store:
        return self

    def __exit__(self, *error) -> None:
        needed = {part["folder"] for table in self.version()["tables"].values()
                  for parts in table["parts"].values() for part in parts}
        for folder in self.made:
            if not any(f == folder or f.startswith(folder + "/") for f in needed):
                self._files.delete(self._path(folder), True)
        self.made.clear()

    def version(self) -> dict:
        """The latest version: its number, and each table's schema and folders by part."""
        folder = self._path(f"{self.root}/_versions")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        latest = max((n for n in names if n.endswith(".json")), default=None)
        if latest is None:
            return {"number": 0, "tables": {}}
        stream = self._files.open(self._path(folder, latest))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def __contains__(self, name: str) -> bool:
        return name in self.version()["tables"]

    def rows(self, name: str) -> int:
        """The number of rows of a table, without reading it; 0 if there is none."""
        table = self.version()["tables"].get(name, {"parts": {}})
        return sum(part["rows"] for parts in table["parts"].values() for part in parts)

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or the given parts of it."""
        table = self.version()["tables"][name]
        chosen = table["parts"] if parts is None else [p for p in parts if p in table["parts"]]
        folders = [x["folder"] for p in chosen for x in table["parts"][p]]
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def scratch(self) -> str:
        """The path of a new folder.  What is written there goes with this run, unless a table needs it."""
        self.made.append(f"{self.root}/rows/{uuid.uuid4().hex}")
        return self.made[-1]

    def staged(self, df: DataFrame, by: str | None = None) -> str:
        """Write rows to a new folder that no table has yet, in one subfolder for each value of ``by``."""
        folder = self.scratch()
        (df.write.partitionBy(by) if by else df.write).parquet(folder)
        return folder

    def change(self, tables: Mapping[str, DataFrame], by: Mapping[str, str] | None = None,
               append: bool = False) -> None:
        """Replace the contents of several tables in one step, or append to them.

        ``by`` names a column of text without slashes for tables kept in parts.  It isn't
        stored with the rows, and parts that ``tables`` has no rows for stay as they are.
        """
        version, new = self.version(), {}
        for name, df in tables.items():
            column = (by or {}).get(name)
            new[name] = self.described(self.staged(df, column), df.schema, column)
            parts, old = new[name]["parts"], version["tables"].get(name, {"parts": {}})["parts"]
            if append:
                parts = {p: old.get(p, []) + [x for x in new_ if x["rows"] or p not in old] for p, new_ in parts.items()}
            new[name]["parts"] = (old | parts) if column or append else parts
        self.commit(version, new)

    def described(self, folder: str, schema: StructType, by: str | None = None) -> dict:
        """What a version says of a table whose rows :meth:`staged` wrote to ``folder``."""
        rows = self.spark.read.schema(schema).parquet(folder)
        if by is None:
            return {"schema": schema.jsonValue(), "parts": {"": [{"folder": folder, "rows": rows.count()}]}}
        return {"schema": rows.drop(by).schema.jsonValue(),
                "parts": {r[0]: [{"folder": f"{folder}/{by}={r[0]}", "rows": r[1]}]
                          for r in rows.groupBy(by).count().collect()}}

    def commit(self, version: dict, tables: dict) -> None:
        """Publish the version that follows ``version``; fail if another writer already did."""
        number = version["number"] + 1
        text = json.dumps({"number": number, "tables": version["tables"] | tables})
        draft, final = (self._path(f"{self.root}/_versions/{n}") for n in (f"{uuid.uuid4().hex}.draft", f"{number:012d}.json"))
        stream = self._files.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            self._files.delete(draft, False)
            raise RuntimeError(f"{self.root} was changed by another run")


def merge_rows(store: Store, name: str, delivery: DataFrame, keys: list[str], period: Column) -> None:
    """Bring a delivery into a table kept by ``period``, a text such as the month.

    A delivered row replaces the stored row with the same ``keys`` or is added.  Of several
    delivered rows with the same keys the largest counts, compared column by column with
    NULL lowest.  Periods without delivered rows are neither read nor written.  Rows with a
    NULL key are left out.
    """
    rows = delivery.dropna(subset=keys).groupBy(*keys).agg(F.max(F.struct(*delivery.columns)).alias("_row")).select("_row.*")
    new = store.spark.read.schema(delivery.schema).parquet(store.staged(rows))
    if name in store:
        periods = [r[0] for r in new.select(period).distinct().collect()]
        old = store.read(name, periods)
        new = new.unionByName(old.join(new.select(*keys), keys, "left_anti").select(*delivery.columns))
    store.change({name: new.withColumn("_period", period)}, {name: "_period"})
