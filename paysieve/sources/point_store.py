"""The dashboard's point store: alert points in Parquet, partitioned by UTC date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import period_end, utc_date
from paysieve.schemas import POINT
from paysieve.storage import Folder

POINT_DATE = "point_date"
DASHBOARD_MINUTES = 15


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval ``[start, stop)``. Either bound is optional; naive datetimes are treated as UTC."""

    start: datetime | None = None
    stop: datetime | None = None

    def or_latest(
        self, points: DataFrame, minutes: float = DASHBOARD_MINUTES
    ) -> TimeRange:
        """Default ``stop`` to the end of the latest point's minute, and ``start`` to ``minutes`` before ``stop``."""
        stop = self.stop
        if stop is None:
            latest_minute_end = points.agg(
                F.unix_seconds(period_end(F.max("point_ts"), 60))
            ).first()[0]
            if latest_minute_end is None:
                return self
            stop = datetime.fromtimestamp(latest_minute_end, timezone.utc)
        return TimeRange(self.start or _to_utc(stop) - timedelta(minutes=minutes), stop)

    def touches(self, date: str) -> bool:
        """Return whether the UTC date, given as ``yyyy-MM-dd``, may overlap the range."""
        on_or_after_start = (
            self.start is None or date >= _to_utc(self.start).date().isoformat()
        )
        return on_or_after_start and (
            self.stop is None or date <= _to_utc(self.stop).date().isoformat()
        )

    def select(self, points: DataFrame) -> DataFrame:
        """Filter the points to this range, with partition pruning if they are partitioned by date."""
        is_partitioned = POINT_DATE in points.columns
        if self.start is not None:
            min_ts = _to_utc(self.start)
            points = points.where(F.col("point_ts") >= min_ts)
            points = (
                points.where(F.col(POINT_DATE) >= min_ts.date())
                if is_partitioned
                else points
            )
        if self.stop is not None:
            max_ts = _to_utc(self.stop) - timedelta(microseconds=1)
            points = points.where(F.col("point_ts") <= max_ts)
            points = (
                points.where(F.col(POINT_DATE) <= max_ts.date())
                if is_partitioned
                else points
            )
        return points


def _to_utc(time: datetime) -> datetime:
    return (
        time.astimezone(timezone.utc)
        if time.tzinfo
        else time.replace(tzinfo=timezone.utc)
    )


def save_points(points: DataFrame, store: Folder) -> None:
    store.write_table(points.withColumn(POINT_DATE, utc_date("point_ts")), [POINT_DATE])


def read_points(store: Folder, dates: Sequence[str] | None = None) -> DataFrame:
    """Read points written by :func:`save_points` or the alert bridge. ``dates`` limits which partitions are listed."""
    folders = (
        [store] if dates is None else [store / f"{POINT_DATE}={date}" for date in dates]
    )
    reader = store.spark.read.schema(POINT.struct.add(POINT_DATE, "date")).option(
        "basePath", store.path
    )
    return reader.parquet(*(folder.path for folder in folders))


def read_range(
    store: Folder, time_range: TimeRange, minutes: float = DASHBOARD_MINUTES
) -> DataFrame:
    """Read a time range, by default the store's latest ``minutes``, without opening other date partitions."""
    dates = [name.removeprefix(f"{POINT_DATE}=") for name in store.names()]
    resolved_range = time_range.or_latest(
        read_points(store, [] if time_range.stop else dates[-1:]), minutes
    )
    return resolved_range.select(
        read_points(store, [date for date in dates if resolved_range.touches(date)])
    )
