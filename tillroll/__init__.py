"""tillroll: a Spark-native retail warehouse.

The nightly load cleans a hardware-store chain's raw text extracts (brands,
categories, stores, products, stock snapshots, receipt links and receipt lines)
into a typed detail layer with a full account of every rejected row, then
derives reporting marts and analytics from it.  Every job is a lazy DataFrame
plan; only the job runners in :mod:`tillroll.plans.jobs` and the streaming
jobs write anything.
"""

from tillroll.config import Settings

__all__ = ["Settings"]
