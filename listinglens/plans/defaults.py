"""Default parameters of the runnable jobs (all overridable by keyword)."""

DAY = "2025-06-22"
AS_OF = "2025-06-22"
NOW = "2025-06-22 13:30:00"
LONG_LOOKBACK = 14
SHORT_LOOKBACK = 7
RANGE_START = "2025-06-10 00:00:00"
RANGE_END = "2025-06-20 23:59:59"
LEGACY_RANGE_START = "2025-06-02 00:00:00"
LEGACY_RANGE_END = "2025-06-04 23:59:59"
SHOP_NO = "1000000"
PROVINCE_CODE = "11"
