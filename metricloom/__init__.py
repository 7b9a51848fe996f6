"""Product analytics and experiment analysis on Apache Spark."""

__version__ = "0.1.0"
