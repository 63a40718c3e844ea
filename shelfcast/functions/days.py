"""Column expressions for day labels, date parts, forecast steps and dataset splits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.timeline import Timeline

SATURDAY = 5


def parse_day_label(label: Column | str) -> Column:
    """Parse the day number from a label such as ``d_17``. Invalid labels return null."""
    return F.regexp_extract(label, r"^d_([0-9]+)\z", 1).try_cast("int")


def format_day_label(day_number: Column | str) -> Column:
    """Format a day number as a label such as ``d_17``."""
    return F.concat(F.lit("d_"), day_number)


def parse_date(text: Column | str) -> Column:
    return F.to_date(text, "yyyy-MM-dd")


def is_weekend(date: Column | str) -> Column:
    return (F.weekday(date) >= SATURDAY).cast("int")


def extract_date_parts(date: Column | str) -> dict[str, Column]:
    """Return the day of month, ISO week, month, calendar year, weekday (Monday = 0) and weekend flag."""
    return {
        "tm_d": F.dayofmonth(date),
        "tm_w": F.weekofyear(date),
        "tm_m": F.month(date),
        "tm_y": F.year(date),
        "tm_dw": F.weekday(date),
        "tm_w_end": is_weekend(date),
    }


def forecast_step(days_ahead: Column, block_days: int) -> Column:
    """Return a day's forecast step: days since the origin, rounded up to a multiple of ``block_days``."""
    return (F.ceil(days_ahead / block_days) * block_days).cast("int")


def assign_split(timeline: Timeline) -> Column:
    """Assign day ``d`` to the ``train``, ``valid`` or ``predict`` split."""
    day = F.col("d")
    return (
        F.when(day <= timeline.last_train_day, "train")
        .when(day <= timeline.last_day, "valid")
        .otherwise("predict")
    )
