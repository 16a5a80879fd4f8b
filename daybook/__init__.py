"""Daily Spark ETL for clickstream and payment data: clean, convert, validate and publish."""

__version__ = "0.2.0"
