"""aerolake: a Spark-native flight-operations warehouse.

Raw flight-status JSON objects are landed into Bronze, cleaned and deduplicated into
Silver, modelled as two star schemas (curated and gold), aggregated into marts and
chart series, checked for quality, and kept current from a live poll feed with
Structured Streaming.  Every step is a DataFrame function built from native Spark
expressions so Catalyst and whole-stage code generation do the heavy lifting.
"""

from aerolake.session import configure_session

__all__ = ["configure_session"]
