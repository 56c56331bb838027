"""Large tables whose updates and deletes touch only the files they concern.

A sliced table is a partitioned Parquet table: by the month of a row's time, by
a hash of its key, and by the append that brought it.  The catalog knows the
folder of every partition, and files are never changed in place.  A change
rewrites the partitions that hold rows to change into a new folder and points
the catalog at it; a delete of whole partitions only removes their entries.
All other files stay as they are, and readers of the old ones are not disturbed.

Every partition is switched at once, but several are not.  If a job stops in
between, running the same change again completes it.  One writer per table is
assumed.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from granary.operators.joins import broadcast_if_small
from granary.session import run_token
from granary.sources import catalog
from granary.sources.catalog import quote

MONTH, SLICE, LOAD = "_month", "_slice", "_load"
PLACE = [MONTH, SLICE, LOAD]
NO_MONTH = "none"


def month_name(time: Column) -> Column:
    """The partition value of a time; rows without one share a partition."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(NO_MONTH))


@dataclass(frozen=True)
class SlicedTable:
    """A sliced table ``name`` with its key and time column.

    ``slices`` is how many files a month's load is cut into; choose it so that
    one holds some hundred megabytes.  A row's key and time never change.
    """

    spark: SparkSession
    name: str
    key: str
    time: str
    slices: int = 8

    # ------------------------------------------------------------ reading

    def rows(self) -> DataFrame:
        """The table's rows, without the partition columns."""
        return self.spark.table(self.name).drop(*PLACE)

    def files(self) -> set[str]:
        """The paths of all files that hold the table's rows now."""
        return set(self.spark.table(self.name).inputFiles())

    def _places(self) -> list[tuple[str, ...]]:
        """(month, slice, load) of every partition, from the catalog alone."""
        rows = self.spark.sql(f"SHOW PARTITIONS {quote(self.name)}").collect()
        return [tuple(part.partition("=")[2] for part in r[0].split("/")) for r in rows]

    def _at(self, places: set[tuple[str, ...]]) -> DataFrame:
        """The rows of some partitions; no file of another partition is read."""
        table = self.spark.table(self.name)
        listed = [F.col(c).cast("string").isin(sorted({p[i] for p in places})) for i, c in enumerate(PLACE)]
        exact = self.spark.createDataFrame([("/".join(p),) for p in sorted(places)], "_place string")
        return (table.where(listed[0] & listed[1] & listed[2])
                .join(F.broadcast(exact), F.concat_ws("/", *PLACE) == F.col("_place"), "left_semi"))

    def newest(self) -> datetime.datetime | None:
        """The latest time of any row, read from the last month that has one."""
        for month in sorted({p[0] for p in self._places()} - {NO_MONTH}, reverse=True):
            found = self.spark.table(self.name).where(F.col(MONTH) == month).agg(F.max(self.time)).first()[0]
            if found is not None:
                return found
        return None

    # ------------------------------------------------------------ writing

    def create(self, schema: StructType) -> "SlicedTable":
        """Create the empty table, replacing one of that name."""
        catalog.forget_table(self.spark, self.name)
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {quote(self.name)} ({columns}, {MONTH} STRING, {SLICE} INT, {LOAD} STRING) "
                       f"USING parquet PARTITIONED BY ({', '.join(PLACE)}) "
                       f"LOCATION '{catalog.new_location(self.spark, self.name)}'")
        return self

    def _placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the partition they go to as a new load."""
        return rows.withColumns({MONTH: month_name(F.col(self.time)),
                                 SLICE: F.pmod(F.xxhash64(self.key), F.lit(self.slices)).cast("int"),
                                 LOAD: F.lit(run_token())})

    def append(self, rows: DataFrame) -> None:
        """Add rows as partitions of their own."""
        self._write(self._placed(rows), set())

    def _write(self, rows: DataFrame, replaced: set[tuple[str, ...]]) -> None:
        """Write ``rows`` to a new folder and let them take the place of ``replaced``."""
        folder = catalog.new_location(self.spark, self.name)
        (rows.repartition(F.xxhash64(*PLACE)).write.partitionBy(*PLACE).parquet(folder))
        written = set()
        if self._has_files(folder):
            for path in self.spark.read.parquet(folder).inputFiles():
                written.add(tuple(part.partition("=")[2] for part in path.split("/")[-4:-1]))
        for place in sorted(written & replaced):
            self.spark.sql(f"ALTER TABLE {quote(self.name)} {_spec(place)} SET LOCATION '{_folder(folder, place)}'")
        new = [f"{_spec(p)} LOCATION '{_folder(folder, p)}'" for p in sorted(written - replaced)]
        if new:
            self.spark.sql(f"ALTER TABLE {quote(self.name)} ADD {' '.join(new)}")
        self._forget(replaced - written)

    def _has_files(self, folder: str) -> bool:
        listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
            .option("pathGlobFilter", "*.parquet").load(folder)
        return bool(listing.inputFiles())

    def _forget(self, places: set[tuple[str, ...]]) -> None:
        """Take partitions out of the catalog; their files stay on disk."""
        if places:
            self.spark.sql(f"ALTER TABLE {quote(self.name)} DROP {', '.join(map(_spec, sorted(places)))}")

    # ------------------------------------------------------------ changes

    def _holding(self, rows: DataFrame) -> set[tuple[str, ...]]:
        found = rows.select(*[F.col(c).cast("string") for c in PLACE]).distinct().collect()
        return {tuple(r) for r in found}

    def update_where(self, assignments: dict[str, Column], predicate: Column) -> int:
        """``UPDATE t SET c = expr WHERE p``; returns how many partitions were rewritten."""
        if {self.key, self.time} & set(assignments):
            raise ValueError("a row's key and time cannot be updated; delete it and append a new one")
        places = self._holding(self.spark.table(self.name).where(predicate))
        if places:
            types = {f.name: f.dataType for f in self.spark.table(self.name).schema}
            hit = F.coalesce(predicate, F.lit(False))
            self._write(self._at(places).withColumns(
                {c: F.when(hit, new.cast(types[c])).otherwise(F.col(c)) for c, new in assignments.items()}), places)
        return len(places)

    def delete_where(self, predicate: Column) -> int:
        """``DELETE FROM t WHERE p``; returns how many partitions were rewritten or dropped."""
        places = self._holding(self.spark.table(self.name).where(predicate))
        if places:
            self._write(self._at(places).where(~F.coalesce(predicate, F.lit(False))), places)
        return len(places)

    def delete_before(self, cutoff: datetime.datetime) -> int:
        """Delete rows with a time before ``cutoff``; those without a time stay.

        Months before the cutoff's are dropped unread, and only its own month
        is looked at.  Returns how many partitions changed.
        """
        month = f"{cutoff:%Y-%m}"
        old = {p for p in self._places() if p[0] != NO_MONTH and p[0] < month}
        self._forget(old)
        return len(old) + self.delete_where((F.col(MONTH) == month) & (F.col(self.time) < F.lit(cutoff)))

    def merge(self, changes: DataFrame, changed_at: str, deleted: str) -> int:
        """Apply a feed of new, corrected and cancelled rows.

        ``changes`` has the table's columns, the order of a key's changes in
        ``changed_at`` and whether it removes the row in ``deleted``.  The
        latest change of a key decides, so changes may arrive in any order and
        more than once.  Only partitions that hold a changed row are rewritten;
        new rows become partitions of their own.  Returns how many were rewritten.
        """
        columns = self.rows().columns
        row = F.struct(*[F.col(c) for c in columns])
        latest = (changes.groupBy(F.col(self.key).alias("_key"))
                  .agg(F.max_by(F.struct(row.alias("row"), F.col(deleted).alias("gone")), changed_at).alias("_new")))
        latest = catalog.save_table(latest.withColumns({
            MONTH: month_name(F.col("_new.row")[self.time]),
            SLICE: F.pmod(F.xxhash64("_key"), F.lit(self.slices)).cast("int")}), f"{self.name}_{run_token()}_feed")
        near = {(r[0], str(r[1])) for r in latest.select(MONTH, SLICE).distinct().collect()}
        candidates = {p for p in self._places() if p[:2] in near}
        feed = broadcast_if_small(latest.select("_key", "_new"))
        if candidates:
            stored = self._at(candidates).select(F.col(self.key).alias("_key"), *PLACE)
            known = catalog.save_table(stored.join(broadcast_if_small(latest.select("_key")), "_key", "left_semi"),
                                       f"{self.name}_{run_token()}_known")
            places = self._holding(known)
            fresh = latest.join(known.select("_key"), "_key", "left_anti")
        else:
            places, fresh = set(), latest
        added = self._placed(fresh.where(~F.col("_new.gone")).select("_new.row.*"))
        if places:
            old = self._at(places)
            changed = (old.select(F.struct(*columns).alias("_old"), F.col(self.key).alias("_key"), *PLACE)
                       .join(feed, "_key", "left").where(~F.coalesce("_new.gone", F.lit(False)))
                       .select(F.coalesce("_new.row", "_old").alias("_row"), *PLACE).select("_row.*", *PLACE))
            added = changed.unionByName(added)
        self._write(added, places)
        return len(places)


def _spec(place: tuple[str, ...]) -> str:
    month, piece, load = place
    return f"PARTITION ({MONTH}='{month}', {SLICE}={piece}, {LOAD}='{load}')"


def _folder(root: str, place: tuple[str, ...]) -> str:
    return "/".join([root, *(f"{c}={v}" for c, v in zip(PLACE, place))])
