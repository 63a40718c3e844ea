"""Column names shared across tables."""

HIERARCHY_COLUMNS = ["item_id", "dept_id", "cat_id", "store_id", "state_id"]
SERIES_COLUMNS = ["id", *HIERARCHY_COLUMNS]

DAY_KEY = ["id", "d"]
STORE_ITEM_KEY = ["store_id", "item_id"]
PRICE_KEY = [*STORE_ITEM_KEY, "wm_yr_wk"]
RUN_KEY = ["forecaster", "origin_d"]

EVENT_COLUMNS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]
EVENT_NAME_COLUMNS = ["event_name_1", "event_name_2"]
PRICE_COLUMNS = [
    "sell_price",
    "price_max",
    "price_min",
    "price_std",
    "price_mean",
    "prev_sell_price",
]
PROMOTION_FLAGS = ["on_promotion", "ten_prc_promo", "prev_wk_promo"]

# Grouping keys of the direct strategy, by forecaster name. Each group is modeled separately.
SEGMENTATIONS = {
    "stores": ["store_id"],
    "depts": ["store_id", "dept_id"],
    "cats": ["store_id", "cat_id"],
}
