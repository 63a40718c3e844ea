"""Source table schemas, as mappings of column names to SQL types."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shelfcast.columns import EVENT_COLUMNS, SERIES_COLUMNS

Schema = Mapping[str, str]

NODES_TYPE = (
    "array<struct<feature:string,threshold:double,null_left:boolean,"
    "left_node:int,right_node:int,leaf_value:double>>"
)

SALES_KEY_SCHEMA = dict.fromkeys(SERIES_COLUMNS, "string")
PRICES_SCHEMA = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "int",
    "sell_price": "double",
}
CALENDAR_SCHEMA = {
    "d": "string",
    "date": "date",
    "wm_yr_wk": "int",
    **dict.fromkeys(EVENT_COLUMNS, "string"),
}
# Calendar columns that are derivable from the date. Any other extra column is a flag feature for the models.
CALENDAR_UNUSED_SCHEMA = {
    "weekday": "string",
    "wday": "int",
    "month": "int",
    "year": "int",
}
LINES_SCHEMA = {"file_name": "string", "line_no": "int", "line_text": "string"}

SOURCE_TABLES = {
    "unit_sales": SALES_KEY_SCHEMA,
    "sell_prices": PRICES_SCHEMA,
    "retail_calendar": CALENDAR_SCHEMA,
    "forecast_template": {"id": "string"},
    "sales_reports": {
        "report_id": "bigint",
        "id": "string",
        "store_id": "string",
        "d": "int",
        "sales": "int",
        "reported_at": "timestamp",
    },
    "past_forecasts": {
        "id": "string",
        "store_id": "string",
        "forecaster": "string",
        "origin_d": "int",
        "d": "int",
        "sales": "double",
    },
    "store_models": {"store_id": "string", "tree_no": "int", "nodes": NODES_TYPE},
    "sales_csv": LINES_SCHEMA,
    "price_csv": LINES_SCHEMA,
}


def day_columns(columns: Iterable[str]) -> dict[int, str]:
    """Map day numbers to the ``d_<n>`` column names of a wide sales table."""
    return {int(name[2:]): name for name in columns if re.fullmatch(r"d_[0-9]+", name)}


def as_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def require_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Return ``df``, or raise an error listing each declared column that is missing or has the wrong type.

    Timestamps are only compared with each other, so they are accepted with or without a time zone.
    """
    actual_types = {name: sql_type.removesuffix("_ntz") for name, sql_type in df.dtypes}
    errors = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in schema.items()
        if actual_types.get(name) != sql_type
    ]
    if errors:
        raise ValueError(f"{table_name}: {'; '.join(errors)}")
    return df
