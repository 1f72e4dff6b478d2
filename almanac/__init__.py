"""almanac: daily weather series on Spark.

Ingest forecast payloads, clean and classify each day, load only unseen dates into a
stored table (batch or Structured Streaming), check data quality, and compute KPIs,
chart datasets and rule-based advice for commuting, farming and outdoor visits.

Every operator is a function from DataFrame to DataFrame that triggers no action;
readers, writers and jobs live in ``sources``, ``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
