"""Aggregate invoice lines into daily time series.

Lines are aggregated by day first, which removes skew: even a country with a third of all lines has one row
per day, so the calendar length bounds the size of every per-series window, array and model fit.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import date_spine
from tallycast.functions.numbers import total
from tallycast.functions.text import WORLDWIDE
from tallycast.operators.lines import filter_not_null
from tallycast.placement import materialize, spread

DAILY_TOTALS_SCHEMA = "date date, country string, price decimal(28,2), times_viewed bigint, line_count bigint"


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last``. Both are ``None`` if the range is empty."""

    first: datetime.date | None
    last: datetime.date | None

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a calendar from the minimum and maximum of the ``date`` column."""
        return cls(*df.agg(F.min("date"), F.max("date")).first())

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1 if self.first else 0

    @property
    def start(self) -> Column:
        return _date_literal(self.first)

    @property
    def end(self) -> Column:
        return _date_literal(self.last)

    @property
    def age(self) -> Column:
        """The number of days from a row's ``date`` to the end of the calendar."""
        return F.datediff(self.end, "date")


def _date_literal(date: datetime.date | None) -> Column:
    return F.lit(date and date.isoformat()).cast("date")


def aggregate_daily_totals(
    lines: DataFrame, keys: Sequence[str] = ("country",)
) -> DataFrame:
    """Aggregate ``price``, ``times_viewed`` and ``line_count`` by date and keys, skipping null dates and keys."""
    sums = (total(name).alias(name) for name in ("price", "times_viewed"))
    return (
        filter_not_null(lines, "date", *keys)
        .groupBy("date", *keys)
        .agg(*sums, F.count("*").alias("line_count"))
    )


def upsert_totals(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str] = ("date", "country")
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by summing the measures per key, preserving the existing schema."""
    sums = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in existing.dtypes
        if name not in keys
    )
    return (
        existing.unionByName(updates.select(*existing.columns))
        .groupBy(*keys)
        .agg(*sums)
    )


def add_worldwide_rows(df: DataFrame, key: str = "country") -> DataFrame:
    """Duplicate each row under the key ``all``. Rows whose key is null or ``all`` appear once, under ``all``."""
    has_own_key = F.col(key) != WORLDWIDE
    labels = F.when(has_own_key, F.array(key, F.lit(WORLDWIDE))).otherwise(
        F.array(F.lit(WORLDWIDE))
    )
    return df.withColumn(key, F.explode(labels))


def left_join_zero_fill(
    spine: DataFrame, measures_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``spine`` to ``measures_df``, filling missing measures with 0."""
    measures = (
        F.coalesce(name, F.lit(0)).alias(name)
        for name in measures_df.columns
        if name not in join_keys
    )
    return spine.join(measures_df, list(join_keys), "left").select(
        *spine.columns, *measures
    )


@dataclass(frozen=True)
class DailySeries:
    """Daily series sharing one calendar. ``rows`` has ``key``, ``date`` and measures; missing days count as 0."""

    rows: DataFrame
    key: str
    calendar: Calendar

    @classmethod
    def of(
        cls, totals: DataFrame, key: str = "country", *, worldwide: bool = True
    ) -> Self:
        """Build series from ``totals`` by grouping on key and date and summing all other columns as measures.

        With ``worldwide``, add an ``all`` series summed across keys. The result is materialized.
        """
        sums = (
            F.sum(name).alias(name)
            for name in totals.columns
            if name not in (key, "date")
        )
        rows = materialize(
            (add_worldwide_rows(totals, key) if worldwide else totals)
            .groupBy("date", key)
            .agg(*sums)
        )
        return cls(rows, key, Calendar.of(rows))

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        *measures: str,
        key: str = "country",
        worldwide: bool = True
    ) -> Self:
        """Build series from dated invoice lines, with ``price`` plus any ``measures`` of ``aggregate_daily_totals``."""
        return cls.of(
            aggregate_daily_totals(lines, [key]).select(
                "date", key, "price", *measures
            ),
            key,
            worldwide=worldwide,
        )

    def recent(self, days: int) -> Self:
        """Return the same series with the calendar truncated to at most the last ``days`` days."""
        if self.calendar.days <= days:
            return self
        return replace(
            self,
            calendar=Calendar(
                self.calendar.last - datetime.timedelta(days - 1), self.calendar.last
            ),
        )

    def names(self) -> DataFrame:
        """Return the distinct series keys."""
        return self.rows.select(self.key).distinct()

    def coverage(self) -> DataFrame:
        """Return each series' first and last date, number of active days and calendar length."""
        return self.rows.groupBy(self.key).agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("active_days"),
            F.lit(self.calendar.days).alias("calendar_days"),
        )

    def dense(self) -> DataFrame:
        """Return one row per series and calendar day, zero-filling missing days."""
        return self.dense_until(
            self.names().withColumn("origin", self.calendar.end)
        ).drop("origin")

    def dense_until(self, origins: DataFrame) -> DataFrame:
        """Expand each (key, ``origin``) row into zero-filled daily rows up to and including the origin."""
        spine = spread(origins).withColumn(
            "date", F.explode(date_spine(self.calendar.start, F.col("origin")))
        )
        return left_join_zero_fill(spine, self.rows, [self.key, "date"])

    def histories(self, **measures: str) -> DataFrame:
        """Collect each series' daily values into arrays, oldest first, with the calendar's last day as ``origin``.

        Each keyword maps an output array column to a measure; the default is ``history="price"``.
        """
        measures = measures or {"history": "price"}
        values = (
            F.col(measure).cast("double").alias(name)
            for name, measure in measures.items()
        )
        day_offset = F.datediff("date", self.calendar.start)
        point = F.when(day_offset >= 0, F.struct(day_offset.alias("day"), *values))
        points = self.rows.groupBy(self.key).agg(
            F.sort_array(F.collect_list(point)).alias("points")
        )
        arrays = (
            _fill_gaps(F.col("points"), name, self.calendar.days).alias(name)
            for name in measures
        )
        return points.select(self.key, self.calendar.end.alias("origin"), *arrays)

    def latest_values(self, days: int, measure: str = "price") -> DataFrame:
        """Like ``histories``, but limited to the last ``days`` days."""
        return latest_values(self.rows, self.key, self.calendar, days, measure)

    def histories_until(self, origins: DataFrame, measure: str = "price") -> DataFrame:
        """Return a measure's ``history`` for each (key, ``origin``) row, up to and including the origin."""
        full_histories = origins.join(
            self.histories(history=measure).drop("origin"), self.key
        )
        return full_histories.withColumn(
            "history",
            F.slice("history", 1, F.datediff("origin", self.calendar.start) + 1),
        )


def _fill_gaps(points: Column, field: str, days: int) -> Column:
    """Convert points sorted by ``day`` to a zero-filled array of one value per day, in O(days) time."""

    def pad_gap(index: Column, next_day: Column | int) -> Column:
        previous_day = F.coalesce(F.get(points, index - 1)["day"], F.lit(-1))
        return F.array_repeat(F.lit(0.0), next_day - previous_day - 1)

    filled = F.transform(
        points,
        lambda point, index: F.concat(
            pad_gap(index, point["day"]), F.array(point[field])
        ),
    )
    return F.concat(F.flatten(filled), pad_gap(F.size(points), days))


def latest_values(
    df: DataFrame, key: str, calendar: Calendar, days: int, measure: str = "price"
) -> DataFrame:
    """Return each key's ``origin`` and a ``history`` of its last ``days`` days, directly from lines or totals.

    Uses a single fixed-width aggregation per series, which scales to millions of distinct keys. The result
    is empty if the calendar is shorter than ``days``.
    """
    sums = (
        total(F.when(calendar.age == age, F.col(measure))).cast("double")
        for age in reversed(range(days))
    )
    return (
        filter_not_null(df, key, "date")
        .filter(F.lit(calendar.days >= days))
        .groupBy(key)
        .agg(calendar.end.alias("origin"), F.array(*sums).alias("history"))
    )


def aggregate_block_totals(series: DailySeries, block_days: int) -> DataFrame:
    """Sum each series into complete blocks aligned to the calendar's end. ``blocks_back`` is 0 for the latest."""
    calendar, key = series.calendar, series.key
    sums = (
        F.sum(name).alias(name)
        for name in series.rows.columns
        if name not in (key, "date")
    )
    first_block_end = F.date_add(
        calendar.start, calendar.days % block_days + block_days - 1
    )
    blocks_back = F.floor(calendar.age / block_days).alias("blocks_back")
    blocks = (
        series.names()
        .withColumn(
            "date", F.explode(date_spine(first_block_end, calendar.end, block_days))
        )
        .select(
            key, blocks_back, F.date_sub("date", block_days - 1).alias("block_start")
        )
    )
    return left_join_zero_fill(
        blocks, series.rows.groupBy(key, blocks_back).agg(*sums), [key, "blocks_back"]
    )
