"""Feature names, in the order models expect them."""

WEEKLY_LAGS = (1, 2, 3, 4, 6, 8, 12, 26, 52)
MONTHLY_LAGS = (1, 2, 3, 6, 12)
WEEKLY_WINDOWS = (4, 8)
MONTHLY_WINDOWS = (3,)

# Weekly training features (23).
WEEKLY_FEATURES = (
    "week", "year", "week_sin", "week_cos", "holiday_days", "work_days",
    "is_may", "is_june", "is_nov", "is_dec",
    "lag_1", "lag_2", "lag_3", "lag_4", "lag_6", "lag_8", "lag_12", "lag_26", "lag_52",
    "rolling_mean_4", "rolling_std_4", "rolling_mean_8", "rolling_std_8",
)

# Monthly training features (17).
MONTHLY_FEATURES = (
    "year", "month", "month_sin", "month_cos", "holiday_days", "work_days",
    "is_may", "is_june", "is_nov", "is_dec",
    "lag_1", "lag_2", "lag_3", "lag_6", "lag_12",
    "rolling_mean_3", "rolling_std_3",
)

# The older monthly set (15) without holiday_days and work_days.
MONTHLY_FEATURES_OLD = tuple(f for f in MONTHLY_FEATURES if f not in ("holiday_days", "work_days"))

# Optional customer features, appended last.
CUSTOMER_FEATURES = ("cust_unique", "cust_top_share", "cust_unique_roll", "cust_top_share_roll")


def features_for(mode: str) -> tuple[str, ...]:
    return WEEKLY_FEATURES if mode == "weekly" else MONTHLY_FEATURES
