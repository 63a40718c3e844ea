"""The retail calendar: one row per day, with its week, events and flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import EVENT_COLUMNS
from shelfcast.functions.days import parse_day_label
from shelfcast.sources.schemas import (
    CALENDAR_SCHEMA,
    CALENDAR_UNUSED_SCHEMA,
    require_schema,
)


def validate_calendar(raw_df: DataFrame, end_day: int | None = None) -> DataFrame:
    """Parse the day labels, keep any extra flag columns, and raise on duplicate or missing days.

    If ``end_day`` is given, the calendar must cover that day and is truncated there. It then has
    exactly ``end_day`` rows regardless of sales volume, which makes it safe to broadcast.
    """
    require_schema(raw_df, CALENDAR_SCHEMA, "calendar")
    flag_cols = [
        name
        for name in raw_df.columns
        if name not in CALENDAR_SCHEMA and name not in CALENDAR_UNUSED_SCHEMA
    ]
    calendar = raw_df.select(
        parse_day_label("d").alias("d"), "date", "wm_yr_wk", *EVENT_COLUMNS, *flag_cols
    )

    n_rows, n_days, first_day, last_day = calendar.selectExpr(
        "count(*)", "count(DISTINCT d)", "min(d)", "max(d)"
    ).first()
    if n_rows != n_days:
        raise ValueError("calendar: a day is repeated or not labelled d_<n>")
    if (first_day, last_day) != (1, n_days):
        raise ValueError(
            "calendar: a day is missing; days must run from d_1 without gaps"
        )
    if end_day is None:
        return calendar
    if last_day < end_day:
        raise ValueError(
            f"calendar: ends on day {last_day}, but the horizon runs to day {end_day}"
        )
    return calendar.filter(F.col("d") <= end_day)
