"""Publishing batches of data in one step.

A writer puts a batch's data into a folder of its own and then publishes it under the batch's name. The name is
taken by renaming a small file, which either happens or does not, and never replaces an earlier one. Readers use
published batches only, so a writer that stops at any moment leaves no half-written data behind, and a batch that
is written twice counts once.

Folding puts the data of all batches so far into one folder, so that reading does not slow down with their number. A
fold counts from the moment its own small file is in place; until then, readers use the folders it was made from. It
names the batches it covers, and those still count as published.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Commits:
    """The published batches of one table, kept in the folder `table`/commits."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table.rstrip("/")
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def new_folder(self) -> str:
        """A fresh data folder, relative to the table."""
        return f"data/{uuid4().hex}"

    def published(self) -> dict[str, str]:
        """Data folder of each published batch by its name, in order of names; batches folded together share one."""
        fold = self._fold()
        covered = set(fold["batches"])
        rest = [name for name in self._names("commits") if unquote(name) not in covered]
        entries = self._read([f"{self.table}/commits/{name}" for name in rest])
        return dict(sorted([*((batch, fold["data"]) for batch in covered), *((e["batch"], e["data"]) for e in entries)]))

    def folders(self) -> list[str]:
        """The data folders that hold every published batch once."""
        return self._paths(self.published())

    def publish(self, batch: str, data: str) -> bool:
        """Make `data` the content of `batch`; false, with nothing changed, if it already has one."""
        return self._create(f"commits/{quote(batch, safe='=-')}", {"batch": batch, "data": data})

    def fold(self, write: Callable[[list[str], str], None], at_least: int = 2) -> bool:
        """If the published batches are in `at_least` folders, put them into one.

        `write` gets those folders and a new one to write their merged content to. False if there are fewer folders, or
        if another writer folded at the same time; its fold then stands, and this one's data is never read.
        """
        number, batches = self._fold()["number"] + 1, self.published()
        folders = self._paths(batches)
        if len(folders) < at_least:
            return False
        data = self.new_folder()
        write(folders, f"{self.table}/{data}")
        return self._create(f"folds/{number:08d}", {"number": number, "data": data, "batches": list(batches)})

    def _paths(self, batches: dict[str, str]) -> list[str]:
        return [f"{self.table}/{data}" for data in dict.fromkeys(batches.values())]

    def _names(self, folder: str) -> list[str]:
        path = self._fs.Path(f"{self.table}/{folder}")
        system = path.getFileSystem(self._conf)
        names = [f.getPath().getName() for f in system.listStatus(path)] if system.exists(path) else []
        return sorted(name for name in names if not name.startswith((".", "_")))

    def _read(self, paths: list[str]) -> list[dict]:
        texts = self.spark.read.text(paths, wholetext=True).collect() if paths else []
        return [json.loads(row.value) for row in texts if row.value]

    def _fold(self) -> dict:
        """The latest fold. It covers all earlier ones."""
        names = self._names("folds")
        return self._read([f"{self.table}/folds/{names[-1]}"])[0] if names else {"number": 0, "data": None, "batches": []}

    def _create(self, name: str, content: dict) -> bool:
        """Put a small file in place in one step; false if there is one already."""
        final = self._fs.Path(f"{self.table}/{name}")
        draft = self._fs.Path(f"{self.table}/drafts/{uuid4().hex}")
        system = final.getFileSystem(self._conf)
        system.mkdirs(final.getParent())
        stream = system.create(draft, False)
        stream.write(json.dumps(content).encode())
        stream.close()
        context = self._fs.FileContext.getFileContext(system.getUri(), self._conf)
        keep = self.spark.sparkContext._gateway.new_array(getattr(self._fs, "Options$Rename"), 0)
        try:
            context.rename(system.makeQualified(draft), system.makeQualified(final), keep)
        except Exception:
            if system.exists(final):
                return False
            raise
        return True
