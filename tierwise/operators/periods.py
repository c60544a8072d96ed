"""Which periods a table holds. There is at most one per day, so the calendar bounds these lists."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.periods import (
    day_date,
    month_end,
    previous_month_end,
    format_snap_date,
)

SNAPSHOT_DATES = {"month": month_end, "day": day_date}


def filter_periods(
    rows: DataFrame, periods: Iterable[int], period: str = "yyyymm"
) -> DataFrame:
    """The rows of some periods. The filter is constant, so it prunes partitions and row groups."""
    return rows.filter(F.col(period).isin(sorted(set(periods))))


def list_periods(rows: DataFrame, period: str = "yyyymm") -> list[int]:
    """The distinct periods, oldest first."""
    return sorted(row[0] for row in rows.select(period).dropna().distinct().collect())


def split_out_of_time(
    rows: DataFrame, period: str = "yyyymm"
) -> tuple[DataFrame, DataFrame]:
    """The rows before the latest period, for training, and the rows of it, for the backtest."""
    is_latest = F.col(period).isin(list_periods(rows, period)[-1:])
    return rows.filter(~is_latest), rows.filter(is_latest)


def snapshot_calendar(
    rows: DataFrame, grain: str, period: str, customer: str, label_months: int = 3
) -> DataFrame:
    """Each ``month`` or ``day`` snapshot with its list date, previous month end, label horizon and size."""
    snap_date = SNAPSHOT_DATES[grain](F.col(period))
    return (
        rows.groupBy(period)
        .agg(F.count_distinct(customer).alias("n_customers"))
        .select(
            F.lit(grain).alias("grain"),
            F.col(period).alias("snapshot_no"),
            snap_date.alias("snap_date"),
            format_snap_date(snap_date).alias("snap_text"),
            previous_month_end(snap_date).alias("previous_month_end"),
            F.add_months(snap_date, label_months).alias("horizon_date"),
            "n_customers",
        )
    )
