"""Declared schemas of the input tables; every column is nullable.

The log is partitioned by local day and hour. ``log_dt`` stays text and
``log_hour`` an integer: supplying the schema keeps Spark from inferring the
day directory as a date.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOG_COLUMNS = (
    "log_dt", "log_hour", "log_date", "env", "servicetype", "logtype", "request", "resultshops",
)

REQUEST_LOG = StructType([
    StructField("log_dt", StringType()),
    StructField("log_hour", IntegerType()),
    StructField("log_date", TimestampNTZType()),
    StructField("env", StringType()),
    StructField("servicetype", StringType()),
    StructField("logtype", StringType()),
    StructField("request", StringType()),
    StructField("resultshops", ArrayType(StringType())),
])

CODES = StructType([
    StructField(name, StringType())
    for name in ("main_cd", "det_cd", "cd_nm", "use_yn", "ref_1", "ref_2", "ref_9", "ref_13")
])

SHOPS = StructType([
    StructField(name, StringType())
    for name in (
        "shop_no", "shop_nm", "shop_owner_no", "rgn1_cd", "rgn2_cd", "rgn3_cd",
        "ct_cd", "use_yn", "block_yn",
    )
])

SUPPORT_TICKETS = StructType(
    [
        StructField("ticket_id", LongType()),
        StructField("opened_at", TimestampNTZType()),
    ]
    + [
        StructField(name, StringType())
        for name in (
            "report_kind", "env", "range_start", "range_end", "logtype", "shop_owner_no",
            "shop_no", "region_small_cd", "region_small_nm", "category_id", "category_nm",
            "show_all", "memo",
        )
    ]
)

# Fields read from a request body; numbers and strings both come back as text,
# and the page object comes back as compact JSON text.
REQUEST_BODY = StructType([
    StructField("subRegionId4User", StringType()),
    StructField("categoryId", StringType()),
    StructField("franchiseNumber", StringType()),
    StructField("page", StringType()),
    StructField("keyword", StringType()),
])

PAGE = StructType([StructField("from", StringType())])

# Fields of a current-generation result element.
RESULT_ELEMENT = StructType([
    StructField("shopNumber", StringType()),
    StructField("shopAd", StructType([StructField("adKind", StringType())])),
    StructField("shopAdsInService", StringType()),
    StructField("shopScore", StringType()),
    StructField("temporaryCloseDate", StringType()),
    StructField("closeDate", StringType()),
    StructField("useBaropay", StringType()),
    StructField("blocked", StringType()),
    StructField("shopOpened", StringType()),
])

# The shop id alone: parsing only it skips re-serialising the element's nested
# values, which the full element schema turns into JSON text.
ELEMENT_ID = StructType([StructField("shopNumber", StringType())])
ELEMENT_ID_AND_AD = StructType([
    StructField("shopNumber", StringType()),
    StructField("shopAd", StructType([StructField("adKind", StringType())])),
])
