"""listinglens: request-log analytics for a marketplace listing and search API, on Spark.

The log records every listing, search, curation and inquiry request with the
shops it returned. The library answers three families of questions:

* traffic: daily usage counts and the busiest second and minute,
* demand: trends per request type, region and food category,
* exposure: whether, where and when a shop appeared in the results.

Every job is a composition of DataFrame operators; Catalyst plans the work.
"""

__all__ = ["config"]
