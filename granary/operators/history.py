"""Row history with validity intervals: point-in-time reads of a table.

A history holds one row per version of a keyed row: its columns plus
``valid_from`` and ``valid_to`` (``[valid_from, valid_to)``, ``valid_to``
null while current).  It is built one snapshot at a time (a slowly changing
dimension of type 2): each new snapshot is joined to the current versions by
key, so only current versions are shuffled and closed versions pass through
unchanged.  A key missing from a snapshot closes its version; a row equal to
its current version (nulls compared equal) keeps it open.

Reads: as of an instant, a number of seconds before now, or just before a
named change recorded in a table of change marks.  Retention drops versions
closed before a horizon and refuses reads older than it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import upkeep
from granary.sources import catalog
from granary.sources.catalog import quote

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
HORIZON_PROPERTY = "granary.history.horizon"


class HistoryRetentionError(ValueError):
    """A read asked for a time older than the history keeps."""


def _ts(value) -> Column:
    """A wall-clock time as a TIMESTAMP_NTZ column.  Python datetimes go
    through their ISO text, so the driver's local time zone never shifts them."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def instant(text: str) -> Column:
    """Text with a UTC offset (``2024-01-01 16:59:59 -0700``) as a UTC time."""
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss XX").cast("timestamp_ntz")


def start_history(snapshot: DataFrame, at) -> DataFrame:
    """The history of a table whose first snapshot is taken at ``at``."""
    return snapshot.select("*", _ts(at).alias(VALID_FROM),
                           F.lit(None).cast("timestamp_ntz").alias(VALID_TO))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, at, keys: list[str]) -> DataFrame:
    """The history after a snapshot taken at ``at`` (later than every
    ``valid_from`` so far).  Keys must be unique within the snapshot."""
    at = _ts(at)
    data_cols = [c for c in snapshot.columns if c not in keys]
    closed = history.where(F.col(VALID_TO).isNotNull())
    current = history.where(F.col(VALID_TO).isNull()).select(
        *keys, F.struct(*data_cols).alias("_old"), F.col(VALID_FROM).alias("_from"))
    fresh = snapshot.select(*keys, F.struct(*data_cols).alias("_new"))
    both = current.join(fresh, keys, "full_outer")
    old, new = F.col("_old"), F.col("_new")
    same = old.isNotNull() & new.isNotNull() & old.eqNullSafe(new)
    key_fields = [F.col(k) for k in keys]

    def version_cols(data: Column, start: Column, end: Column) -> Column:
        return F.struct(*key_fields, *[data[c].alias(c) for c in data_cols],
                        start.alias(VALID_FROM), end.alias(VALID_TO))

    no_end = F.lit(None).cast("timestamp_ntz")
    versions = F.array(
        F.when(old.isNotNull(), version_cols(old, F.col("_from"),
                                             F.when(same, no_end).otherwise(at))),
        F.when(new.isNotNull() & ~same, version_cols(new, at, no_end)))
    changed = both.select(F.inline(F.filter(versions, lambda v: v.isNotNull())))
    order = [*keys, *data_cols, VALID_FROM, VALID_TO]
    return closed.select(*order).unionByName(changed.select(*order))


def as_of(history: DataFrame, at) -> DataFrame:
    """The rows as they were at ``at``: ``valid_from <= at < valid_to``."""
    at = _ts(at)
    visible = (F.col(VALID_FROM) <= at) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > at))
    return history.where(visible).drop(VALID_FROM, VALID_TO)


def at_offset(history: DataFrame, now, seconds: int) -> DataFrame:
    """The rows as they were ``seconds`` (negative: before) from ``now``."""
    return as_of(history, F.timestamp_add("SECOND", F.lit(seconds), _ts(now)))


def before_change(history: DataFrame, marks: DataFrame, mark_id: str,
                  id_col: str = "change_id", ts_col: str = "changed_at") -> DataFrame:
    """The rows just before the change ``mark_id``, whose time is looked up
    in ``marks``: ``valid_from < t <= valid_to``.  A mark that changed
    nothing is allowed."""
    t = marks.where(F.col(id_col) == F.lit(mark_id)).select(F.max(ts_col)).scalar()
    visible = (F.col(VALID_FROM) < t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= t))
    return history.where(visible).drop(VALID_FROM, VALID_TO)


def trim(history: DataFrame, horizon) -> DataFrame:
    """Versions closed before ``horizon`` dropped; current versions and those
    closed at or after it stay."""
    return history.where(F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= _ts(horizon)))


# ------------------------------------------------------------ stored histories
#
# A stored history ``name`` is a view over two tables: ``name__closed``
# holds versions that have ended and only ever grows (and is trimmed by
# retention); ``name__current`` holds the open versions and is rewritten at
# each snapshot.  A snapshot therefore costs a join and a rewrite of the
# size of one snapshot, however long the history grows.

def _parts(name: str) -> tuple[str, str]:
    return f"{name}__closed", f"{name}__current"


def record_snapshot(spark: SparkSession, name: str, snapshot: DataFrame, at,
                    keys: list[str]) -> DataFrame:
    """Add a snapshot taken at ``at`` to the stored history ``name``
    (creating it on the first snapshot).  Retrying a snapshot after a
    failure does not repeat closed versions."""
    closed, current = _parts(name)
    if not spark.catalog.tableExists(current):
        first = start_history(snapshot, at)
        catalog.create_table(spark, closed, first.schema, replace=False)
        catalog.save_table(first, current)
        spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS "
                  f"SELECT * FROM {quote(closed)} UNION ALL SELECT * FROM {quote(current)}")
        return spark.table(name)
    versions = apply_snapshot(spark.table(current), snapshot, at, keys)
    ended = versions.where(F.col(VALID_TO).isNotNull())
    already = spark.table(closed).where(F.col(VALID_TO) == _ts(at)).select(*keys, VALID_FROM)
    ended.join(already, [*keys, VALID_FROM], "left_anti").select(*versions.columns) \
        .write.insertInto(closed)
    upkeep.replace_contents(spark, current, versions.where(F.col(VALID_TO).isNull()))
    return spark.table(name)


def retain(spark: SparkSession, name: str, now: datetime.datetime, days: int) -> DataFrame:
    """Keep ``days`` days of closed versions (``DATA_RETENTION_TIME_IN_DAYS``)
    and remember the horizon, so older reads are refused."""
    closed, _ = _parts(name)
    horizon = now - datetime.timedelta(days=days)
    upkeep.replace_contents(spark, closed, trim(spark.table(closed), horizon))
    spark.sql(f"ALTER TABLE {quote(closed)} SET TBLPROPERTIES "
              f"('{HORIZON_PROPERTY}' = '{horizon.isoformat(sep=' ')}')")
    return spark.table(name)


def horizon_of(spark: SparkSession, name: str) -> datetime.datetime | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(_parts(name)[0])}").collect()
    for r in rows:
        if r.key == HORIZON_PROPERTY:
            return datetime.datetime.fromisoformat(r.value)
    return None


def read_as_of(spark: SparkSession, name: str, at: datetime.datetime) -> DataFrame:
    """A stored history as of ``at``; refused when older than its horizon."""
    horizon = horizon_of(spark, name)
    if horizon is not None and at < horizon:
        raise HistoryRetentionError(f"{name} keeps no history before {horizon}")
    return as_of(spark.table(name), at)


def read_at_offset(spark: SparkSession, name: str, now: datetime.datetime, seconds: int) -> DataFrame:
    """A stored history ``seconds`` (negative: before) from ``now``; refused
    when older than its horizon."""
    return read_as_of(spark, name, now + datetime.timedelta(seconds=seconds))


def read_before_change(spark: SparkSession, name: str, marks: DataFrame, mark_id: str,
                       id_col: str = "change_id", ts_col: str = "changed_at") -> DataFrame:
    """A stored history just before a marked change; refused when the change
    is not later than its horizon."""
    at = marks.where(F.col(id_col) == F.lit(mark_id)).agg(F.max(ts_col)).first()[0]
    horizon = horizon_of(spark, name)
    if at is not None and horizon is not None and at <= horizon:
        raise HistoryRetentionError(f"{name} keeps no history before {horizon}")
    return before_change(spark.table(name), marks, mark_id, id_col, ts_col)


def restore_as_of(spark: SparkSession, table: str, history: str,
                  at: datetime.datetime) -> DataFrame:
    """Replace a table's contents with its rows as they were at ``at``."""
    return upkeep.replace_contents(spark, table, read_as_of(spark, history, at))
