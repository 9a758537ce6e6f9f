"""Customer and purchase analytics for raw e-commerce user exports, built on Apache Spark."""

__version__ = "0.1.0"
