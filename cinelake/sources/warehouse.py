"""Parquet tables whose versions are kept, and which change together.

Every write of a table goes to a new folder under the warehouse root.  Once Spark has
committed the data, one journal entry names the folders of all tables: that entry is the
commit.  Several tables written by one job therefore change at once for everyone who reads
them through the warehouse, and a job that stops before its commit changes nothing.  Older
entries still name the older folders, so a table can be read, and restored, as it was.

The tables are in Spark's catalog too, for readers that use their names in SQL.  They are
repointed one by one right after the commit; a stop in between is made good when the
warehouse is next opened.  Views name the folders they read and are replaced by one
statement, so a view over several tables never mixes two commits.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cinelake.sources.journal import Journal


class Stored(NamedTuple):
    """Written data that may become a table."""

    path: str
    schema: dict  # as JSON

    @classmethod
    def of(cls, path: str, schema: StructType) -> "Stored":
        return cls(path, StructType([StructField(f.name, f.dataType, True) for f in schema]).jsonValue())


class Warehouse:
    """Tables of one catalog database, stored as versioned Parquet under `root`."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.journal = Journal(spark, f"{self.root}/_journal")
        self._published: dict[str, str] = {}  # what the catalog has, as far as this object knows
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self._publish(self.state())

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def last_commit(self) -> int:
        """The number of the newest commit, 0 if there is none."""
        number = self.journal.last()
        while number and "tables" not in self.journal[number]:
            number -= 1
        return number

    def state(self, commit: int | None = None) -> dict:
        """`tables` (name: path and schema) and `views` (name: SQL) as of a commit, the newest by default."""
        number = self.last_commit() if commit is None else commit
        return self.journal[number] if number else {"tables": {}, "views": {}}

    def exists(self, name: str) -> bool:
        state = self.state()
        return name in state["tables"] or name in state["views"]

    def read(self, stored: Stored) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(stored[1])).parquet(stored[0])

    def table(self, name: str, commit: int | None = None) -> DataFrame:
        """A table or view as it is now, or a table as of an earlier commit."""
        tables = self.state(commit)["tables"]
        return self.read(tables[name]) if name in tables else self.spark.table(self.qualified(name))

    def commit(self, tables: dict[str, Stored], views: dict[str, str] | None = None, **notes) -> int:
        """Make written data the tables of these names, all at once; `notes` are kept with the commit."""
        last = self.journal.last()
        state = self.state()
        entry = {"tables": {**state["tables"], **tables}, "views": {**state["views"], **(views or {})}, **notes}
        number = self.journal.append(entry, last)
        self._publish(entry)
        return number

    def _publish(self, state: dict) -> None:
        """Bring the catalog in line with a commit."""
        for name, (path, schema) in state["tables"].items():
            mark = json.dumps([path, schema], ensure_ascii=False)
            if self._published.get(name) == mark:
                continue
            fields = StructType.fromJson(schema)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            known = self.spark.catalog.tableExists(f"{self.database}.{name}")
            if known and self.spark.table(self.qualified(name)).schema == fields:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
            else:
                # The table is external: dropping it leaves its data where it is.
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
                self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet LOCATION '{path}'")
            self._published[name] = mark
        folders = {name: f"parquet.`{path}`" for name, (path, _) in state["tables"].items()}
        for name, select in state["views"].items():
            body = select.format(**folders)
            if self._published.get(name) != body:
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {body}")
                self._published[name] = body

    def new_location(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex}"

    def store(self, name: str, df: DataFrame) -> Stored:
        """Write `df` as a possible version of table `name`, without making it the table."""
        location = self.new_location(name)
        df.write.mode("errorifexists").parquet(location)
        return Stored.of(location, df.schema)

    def attach(self, name: str, location: str, schema: StructType) -> DataFrame:
        """Register existing Parquet data at `location` as table `name` (no copy)."""
        self.commit({name: Stored.of(location, schema)})
        return self.table(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the next version of table `name`, whatever its columns were."""
        self.commit({name: self.store(name, df)})
        return self.table(name)

    def create(self, name: str, schema: StructType, replace: bool = False) -> DataFrame:
        """Create an empty typed table; an existing one is an error unless `replace`."""
        if self.exists(name) and not replace:
            raise ValueError(f"table {self.database}.{name} already exists")
        return self.write(name, self.spark.createDataFrame([], schema))

    def clone(self, source: str, target: str, replace: bool = False) -> DataFrame:
        """Create `target` as an independent copy of `source`: same schema, same rows."""
        if self.exists(target) and not replace:
            raise ValueError(f"table {self.database}.{target} already exists")
        return self.write(target, self.table(source))

    def publish_view(self, name: str, select_sql: str) -> DataFrame:
        """Create or replace a view over this warehouse's tables (no stored copy).

        `select_sql` names the tables in braces, for example `{title_basics}`.  The view
        follows every later commit.
        """
        self.commit({}, {name: select_sql})
        return self.spark.table(self.qualified(name))
