"""Synthetic data for a small retail chain, with a learnable signal and one example of each edge case.

Sales nearly double on weekends and again in weeks with a price cut.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd

LAST_DAY = 420
END_DAY = LAST_DAY + 28

SPECIAL_CHARS_ITEM = 'crème, "fraîche" '
ITEMS = {
    "RICE": ("PANTRY_1", "PANTRY", 9.0),
    "OATS": ("PANTRY_1", "PANTRY", 3.0),
    "SALT": ("PANTRY_1", "PANTRY", 0.6),
    SPECIAL_CHARS_ITEM: ("PANTRY_2", "PANTRY", 5.0),
    "MILK": ("PANTRY_2", "PANTRY", 14.0),
    "SOAP": ("HOME_1", "HOME", 2.0),
    "MOP": ("HOME_1", "HOME", 4.0),
}
# Add two size variants per item so every department has enough weekend rows to meet the minimum leaf size.
ITEMS |= {
    f"{item}_{size}": attributes
    for size in ("S", "XL")
    for item, attributes in ITEMS.items()
}
STORES = ("NR_1", "NR_10", "NR_2")

UNPRICED_SERIES = "SALT_NR_2"
ZERO_SALES_SERIES = "SOAP_NR_10"
MISSING_VALUES_SERIES = "OATS_NR_1"
RECENT_LAUNCH_SERIES = "MOP_NR_2"
HORIZON_LAUNCH_SERIES = "SALT_NR_10"
# The only series in its store, with too little history to train on.
NEW_STORE_SERIES = "RICE_SW_1"
FIRST_PRICED_DAY = {
    RECENT_LAUNCH_SERIES: 414,
    HORIZON_LAUNCH_SERIES: 428,
    NEW_STORE_SERIES: 400,
    "MILK_NR_1": 50,
}
SERIES_NOT_IN_TEMPLATE = "RICE_NR_2"
UNKNOWN_SERIES = "no such series"


@dataclass(frozen=True)
class SmallChain:
    folder: str
    # Daily panel: ``sales`` holds observed values; ``truth`` holds ground truth through the forecast horizon.
    panel: pd.DataFrame


def write_small_chain(folder: Path) -> SmallChain:
    rng = np.random.default_rng(7)
    calendar = _build_calendar()
    days = np.arange(1, END_DAY + 1)
    week_idx = np.arange(END_DAY) // 7
    sales, prices, panel = [], [], []
    for store, item in [(store, item) for store in STORES for item in ITEMS] + [
        ("SW_1", "RICE")
    ]:
        series_id, (dept, cat, base_demand) = f"{item}_{store}", ITEMS[item]
        keys = {"id": series_id, "item_id": item, "dept_id": dept, "cat_id": cat}
        keys |= {"store_id": store, "state_id": store[:2]}
        on_promotion = (rng.random(week_idx[-1] + 1) < 0.15)[week_idx]
        mean = base_demand * np.where(np.isin(days % 7, (1, 2)), 1.8, 1)
        true_sales = rng.poisson(
            mean * np.where(on_promotion, 1.9, 1) * (series_id != ZERO_SALES_SERIES)
        )
        is_missing = (days > LAST_DAY) | (series_id == MISSING_VALUES_SERIES) & np.isin(
            days, (1, 2, 150, LAST_DAY)
        )
        observed = np.where(is_missing, np.nan, true_sales)
        sales.append(
            keys | {f"d_{day}": observed[day - 1] for day in range(1, LAST_DAY + 1)}
        )
        if series_id == UNPRICED_SERIES:
            continue
        rows = pd.DataFrame({**keys, "d": days, "sales": observed, "truth": true_sales})
        rows = rows.assign(
            wm_yr_wk=calendar["wm_yr_wk"], sell_price=np.where(on_promotion, 1.4, 2.1)
        )
        panel.append(rows[days >= FIRST_PRICED_DAY.get(series_id, 1)])
        prices.append(
            panel[-1][
                ["store_id", "item_id", "wm_yr_wk", "sell_price"]
            ].drop_duplicates()
        )

    price_rows = pd.concat(prices, ignore_index=True)
    price_rows.loc[[30, 61], "sell_price"] = np.nan
    unmatched_prices = price_rows[:3].assign(item_id="DISCONTINUED")
    template_ids = [
        row["id"] for row in sales if row["id"] != SERIES_NOT_IN_TEMPLATE
    ] + [UNKNOWN_SERIES]
    tables = {
        "retail_calendar": calendar,
        "unit_sales": pd.DataFrame(sales).astype(
            {f"d_{day}": "Int32" for day in days[:LAST_DAY]}
        ),
        "sell_prices": pd.concat(
            [price_rows.drop(index=100), price_rows[5:40], unmatched_prices]
        ),
        "forecast_template": pd.DataFrame(
            {"id": template_ids} | {f"f{k}": 0.0 for k in range(1, 29)}
        ),
    }
    for name, table in tables.items():
        table.sample(frac=1, random_state=1).to_parquet(
            folder / f"{name}.parquet", index=False
        )
    return SmallChain(str(folder), pd.concat(panel, ignore_index=True))


def _build_calendar() -> pd.DataFrame:
    """Build a retail calendar that starts on a Saturday. Week codes are not contiguous after week 52."""
    days = np.arange(1, END_DAY + 1)
    year, week = np.divmod((days - 1) // 7 + 51, 52)
    return pd.DataFrame(
        {
            "d": [f"d_{day}" for day in days],
            "date": pd.date_range("2015-12-26", periods=END_DAY).date,
            "wm_yr_wk": (11501 + 100 * year + week).astype("int32"),
            "event_name_1": np.select(
                [days % 60 == 0, days % 30 == 0], ["fair", "Été"], None
            ),
            "event_type_1": np.where(days % 30 == 0, "Cultural", None),
            "event_name_2": np.where(days == 360, "Founders", None),
            "event_type_2": np.where(days == 360, "National", None),
            "snap_nr": (days % 30 < 10).astype("int32"),
            "snap_ev": (days % 30 > 20).astype("int32"),
            "snap_sw": (days % 2).astype("int32"),
        }
    )
