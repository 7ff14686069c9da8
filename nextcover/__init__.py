"""Next-purchase analytics for an insurer's book of business, on Apache Spark."""

__version__ = "0.1.0"
