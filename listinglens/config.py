"""Constants of the logged API and its code table.

Everything that names a service, request type, label or code group lives here,
so the operators stay free of literals.
"""

from __future__ import annotations

# Environment of production traffic; the other logged value is "TEST".
RELEASE = "RELEASE"
ENVIRONMENTS = ("RELEASE", "TEST")

# Service codes and their display names; any other service displays as ''.
SERVICE_NAMES = {"BAEMIN": "Baemin", "RIDERS": "Riders"}
MAIN_SERVICE = "BAEMIN"
COURIER_SERVICE = "RIDERS"

# The eight named request types of the API.
KNOWN_LOGTYPES = (
    "BaeminListingLog",
    "BaeminRankShopListingLog",
    "BaeminFranchiseListingLog",
    "BaeminSearchLog",
    "BaeminCurationLog",
    "RidersListingLog",
    "RidersSearchLog",
    "RidersShopInquiryLog",
)
INQUIRY_LOGTYPE = "RidersShopInquiryLog"
MAIN_SEARCH_LOGTYPE = "BaeminSearchLog"
MAIN_LISTING_LOGTYPE = "BaeminListingLog"
FRANCHISE_LISTING_LOGTYPE = "BaeminFranchiseListingLog"
COURIER_LISTING_LOGTYPE = "RidersListingLog"
# Request types whose result lists the legacy exposure check reads.
LEGACY_EXPOSURE_LOGTYPES = ("BaeminListingLog", "BaeminFranchiseListingLog", "RidersListingLog")

# Usage labels of the daily report: request type -> label; other types keep their name.
USAGE_LABELS = {
    "BaeminListingLog": "Baemin Listing",
    "BaeminRankShopListingLog": "Baemin Listing",
    "BaeminFranchiseListingLog": "Baemin Listing",
    "BaeminSearchLog": "Baemin Search",
    "RidersListingLog": "Riders Listing",
    "RidersSearchLog": "Riders Search",
    "BaeminCurationLog": "Baemin Curation",
}
# The older usage labels: the same without the curation label.
BASIC_USAGE_LABELS = {k: v for k, v in USAGE_LABELS.items() if k != "BaeminCurationLog"}

# Service families by type suffix, first match wins; '.' demands one character before.
FAMILY_RULES = (
    (".ListingLog$", "Listing"),
    (".SearchLog$", "Search"),
    (".CurationLog$", "Curation"),
)
LISTING_PATTERN = ".ListingLog$"
SEARCH_PATTERN = ".SearchLog$"

# Korean trend labels of the main service's request types.
MAIN_TYPE_LABELS = {
    "BaeminListingLog": "배민리스팅",
    "BaeminRankShopListingLog": "맛집랭킹",
    "BaeminSearchLog": "배민검색",
    "BaeminFranchiseListingLog": "프랜차이즈",
}
# Korean trend labels of the courier service's request types.
COURIER_TYPE_LABELS = {
    "RidersListingLog": "배라리스팅",
    "RidersSearchLog": "배라검색",
}

# Code groups of the shared code table.
LARGE_REGION = "B0006"
MIDDLE_REGION = "B0007"
SMALL_REGION = "B0008"
CATEGORY = "B0013"
# Middle-region code left out of district reports.
SPECIAL_MIDDLE_CODE = "99999"

# Keys of a shop's region map: large, middle and small level.
SHOP_REGION_KEYS = ("대", "중", "소")

# Request body keys.
SMALL_REGION_KEY = "subRegionId4User"
CATEGORY_KEY = "categoryId"
FRANCHISE_KEY = "franchiseNumber"
PAGE_KEY = "page"
KEYWORD_KEY = "keyword"

# Partitions and user-typed bounds are local time, UTC+9; log_date is UTC.
LOCAL_OFFSET_HOURS = 9

# Sections of the daily digest.
USAGE_SECTION = "[App Request]"
RPS_SECTION = "[Max(RPS)]"
RPM_SECTION = "[Max(RPM)]"

# Exposure flags and the position of a miss.
SHOWN = "O"
NOT_SHOWN = "X"
MISS_POSITION = -99
