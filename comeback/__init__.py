"""comeback: customer retention analytics on Spark.

From marketplace order, buyer, payment, line, product, review and lookup
tables, the library works out who buys again and what customers are worth:
data-quality profiling, per-person purchase histories, RFM segments, lifetime
value, monthly cohorts, time to second purchase, and repeat rates by product
category and review score.  Every operator is a ``DataFrame -> DataFrame``
function; all data work runs on Spark.
"""

from comeback.config import RetentionConfig, DEFAULT_CONFIG

__all__ = ["RetentionConfig", "DEFAULT_CONFIG"]
