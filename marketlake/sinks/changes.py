"""Tables that grow by change files instead of being written anew.

Each batch adds one folder with its own rows. Folders are folded together when
the newer ones have grown as large as the one before them, so a table consists
of few folders, each much larger than the next, and a row is rewritten only
about log(table size / batch size) times. Readers fold what is left on the fly.

A folder is named for the batches that it covers, and counts once Spark has put
its ``_SUCCESS`` marker there. A stopped write or fold therefore changes
nothing, and a batch that is handed over again can be told from a new one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.sinks import files

_NAME = re.compile(r"b(\d+)-(\d+)_\w+")


@dataclass(frozen=True)
class Segment:
    first: int
    last: int
    path: str


class ChangeTable:
    """A table below ``path`` whose rows ``fold`` reduces to its current state.

    ``fold`` must give the same result whether it sees all rows at once or
    the folded rows of some batches along with others: the newest row of each
    key, distinct rows and sums do.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.fold = spark, path.rstrip("/"), schema, fold
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def segments(self) -> list[Segment]:
        """The folders that make up the table, oldest first."""
        found = []
        for name in files.list_folders(self.spark, self.path):
            if (m := _NAME.fullmatch(name)) and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(Segment(int(m[1]), int(m[2]), f"{self.path}/{name}"))
        out: list[Segment] = []
        for s in sorted(found, key=lambda s: (s.first, -s.last)):
            if not out or s.last > out[-1].last:  # else a fold has taken its place
                out.append(s)
        return out

    def committed(self, batch_id: int) -> bool:
        return any(s.first <= batch_id <= s.last for s in self.segments())

    def _read(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[s.path for s in segments])

    def rows(self, before: int | None = None) -> DataFrame:
        """All stored rows, not folded; only those of batches below ``before``, if given."""
        return self._read([s for s in self.segments() if before is None or s.last < before])

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch that no fold has taken in yet."""
        return self._read([s for s in self.segments() if s.first == s.last == batch_id])

    def current(self) -> DataFrame:
        segments = self.segments()
        rows = self._read(segments)
        return rows if len(segments) == 1 else self.fold(rows)

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        path = f"{self.path}/b{first:012d}-{last:012d}_{uuid.uuid4().hex}"
        self.fold(df.select(*self.schema.fieldNames())).write.parquet(path)
        self._written.add(path)

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Store the folded rows of a batch; without an id, of the next one."""
        if batch_id is None:
            batch_id = max((s.last for s in self.segments()), default=-1) + 1
        self._write(rows, batch_id, batch_id)

    def compact(self) -> None:
        """Fold the newest folders with each older one that is no larger than they are.

        Folders that this object wrote and that were folded are removed at
        the next fold, so a reader of the state before can finish.
        """
        newest: list[Segment] = []
        size = 0
        for s in reversed(self.segments()):
            own = files.size(self.spark, s.path)
            if newest and own > size:
                break
            newest.append(s)
            size += own
        if len(newest) < 2:
            return
        self._write(self._read(newest), newest[-1].first, newest[0].last)
        for path in self._replaced:
            files.delete_own(self.spark, path)
        self._replaced = [s.path for s in newest if s.path in self._written]
