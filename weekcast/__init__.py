"""weekcast: weekly sell-out analytics on Spark.

Cleaning and validation of raw weekly sales loads, enrichment with product and region masters,
per-series statistics, centred moving averages and ratio-to-moving-average seasonal indices,
demand regression with hold-out evaluation, price-list work, file and database import/export,
and streaming variants of the validation, statistics and index jobs.

The building blocks live in :mod:`weekcast.operators` (DataFrame to DataFrame functions),
:mod:`weekcast.functions` (column expressions), :mod:`weekcast.sources` (readers and writers)
and :mod:`weekcast.streaming`; :mod:`weekcast.plans` holds the end-to-end jobs.
"""

__version__ = "0.1.0"
