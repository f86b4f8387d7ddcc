"""Small change files beside the fact table, merged when read and compacted later.

A batch of reloaded or streamed rows costs what it holds: it is written beside the table and
noted in a log, and no stored day is rewritten.  The log names the files of every day, so a read
merges just the changes of the days that it asks for.  :meth:`ChangedTable.compact` brings all
noted changes into the table in one job.

A change stands in a *generation*.  The rows of a later generation replace those of an earlier
one and of the table; within one, each key keeps its largest views, however the rows fall into batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import HOUR_KEY
from trendmill.sources.store import FACT_COLUMNS, FACT_SCHEMA, FactTable, collapse_keys
from trendmill.sources.tables import found_files

#: ``day`` has rows of this batch; ``merged`` notes say that all batches up to this one are in the table.
LOG_SCHEMA = "generation bigint, batch bigint, day int, merged boolean"


class ChangedTable(FactTable):
    """A fact table with change files.  One writer at a time is assumed."""

    @property
    def _log(self) -> str:
        return f"{self.path}_change_log"

    def _folder(self, generation: int, batch: int) -> str:
        return f"{self.path}_changes/generation={generation}/batch={batch}"

    def _note(self, rows: list[tuple[int, int, int | None, bool]]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)

    def _noted(self) -> tuple[set[tuple[int, int, int]], set[tuple[int, int, int]]]:
        """Generation, batch and day of all changes, and of those that aren't in the table yet: a few per loaded day."""
        if not found_files(self.spark.read.schema(LOG_SCHEMA).parquet, self._log):
            return set(), set()
        notes = self.spark.read.schema(LOG_SCHEMA).parquet(self._log).distinct().collect()
        merged = {(r.generation, r.batch, r.day) for r in notes if r.merged}
        every = {(r.generation, r.batch, r.day) for r in notes}
        return every, every - merged

    def change(self, new: DataFrame, batch: int, generation: int = 0) -> list[int]:
        """Store the rows of a batch as changes; the same batch again replaces them.  Returns its days."""
        folder = self._folder(generation, batch)
        rows = collapse_keys(new).hint("rebalance", "day")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)
        written = self.spark.read.schema(FACT_SCHEMA).parquet(folder)
        days = sorted(r.day for r in written.select("day").distinct().collect())
        if days:
            self._note([(generation, batch, day, False) for day in days])
        return days

    def _parts(self, days: list[int], changes: set[tuple[int, int, int]]) -> list[DataFrame]:
        """The table's rows of some days, and the given changes of those days."""
        parts = []
        if self.exists():
            parts.append(self.read().where(F.col("day").isin(days)).withColumn("generation", F.lit(-1).cast("bigint")))
        paths = [f"{self._folder(g, b)}/day={day}" for g, b, day in sorted(changes) if day in set(days)]
        if paths:
            reader = self.spark.read.schema(f"{FACT_SCHEMA}, generation bigint").option("basePath", f"{self.path}_changes")
            parts.append(reader.parquet(*paths).select(*FACT_COLUMNS, "generation"))
        return parts

    def _merged(self, days: list[int], changes: set[tuple[int, int, int]]) -> DataFrame:
        """The table's rows of some days with the given changes of those days."""
        parts = self._parts(days, changes)
        if not parts:
            return self.spark.createDataFrame([], FACT_SCHEMA).select(*FACT_COLUMNS)
        latest = F.max_by("views", F.struct("generation", "views")).alias("views")
        return reduce(DataFrame.unionByName, parts).groupBy(*HOUR_KEY).agg(latest).select(*FACT_COLUMNS)

    def _relevant(self) -> tuple[list[int], set[tuple[int, int, int]]]:
        """Days with changes that aren't in the table yet, and all changes of their generations.

        Those merged before count too, as a key keeps the largest views of its generation.
        """
        every, pending = self._noted()
        open_ = {g for g, _, _ in pending}
        return sorted({day for _, _, day in pending}), {c for c in every if c[0] in open_}

    def current(self, days: list[int]) -> DataFrame:
        """Rows of the given days as they are with all changes."""
        return self._merged(days, self._relevant()[1])

    def size(self, days: list[int]) -> int:
        """Stored rows and changes of the given days, counted without merging them: at least those of :meth:`current`."""
        return sum(part.count() for part in self._parts(days, self._relevant()[1]))

    def compact(self) -> list[int]:
        """Bring all changes into the table, rewriting each changed day once.  Returns those days.

        Stopped halfway, it can be run again.
        """
        days, changes = self._relevant()
        if days:
            merged = self._merged(days, changes)
            if self.exists():
                self._rewrite(merged)
            else:
                self.replace(merged)
            self._note([(*change, True) for change in sorted(self._noted()[1])])
        return days
