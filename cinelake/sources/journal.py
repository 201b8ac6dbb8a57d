"""A lasting, ordered record of what happened to a warehouse, one small JSON file per entry.

Entries are numbered from 1.  An entry is written under another name and then renamed, so a
reader sees all of it or nothing, and a number that is taken is an error: of two writers
that started from the same state, the later one fails instead of undoing the other's work.
The folder may be in any store that Spark can write.
"""

import json
import uuid

from pyspark.sql import SparkSession


class Journal:
    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._io = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        self._read: dict[int, dict] = {}

    def last(self) -> int:
        """The number of the newest entry, 0 if there is none."""
        if not self._files.exists(self._folder):
            return 0
        names = (s.getPath().getName() for s in self._files.listStatus(self._folder))
        return max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)

    def __getitem__(self, number: int) -> dict:
        if number not in self._read:
            stream = self._files.open(self._path(self._folder, f"{number:08d}.json"))
            try:
                self._read[number] = json.loads(self._io.toString(stream, "UTF-8"))
            finally:
                stream.close()
        return self._read[number]

    def append(self, entry: dict, after: int) -> int:
        """Add an entry as number `after` + 1; an error if there is one already."""
        number = after + 1
        target = self._path(self._folder, f"{number:08d}.json")
        draft = self._path(self._folder, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(draft, False)
        stream.write(json.dumps(entry, ensure_ascii=False).encode())
        stream.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"entry {number} was written by another job meanwhile")
        return number
