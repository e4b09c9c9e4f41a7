"""metricseal: certified business metrics on Spark.

Raw usage, subscription and refund tables are shaped into a star schema, every
declared metric is evaluated twice (once from its declarative definition and
once by independent hand-written logic), and a metric is certified only when it
is registered, its source is fresh and both evaluations agree.
"""

from metricseal.params import CertifyParams

__all__ = ["CertifyParams"]
