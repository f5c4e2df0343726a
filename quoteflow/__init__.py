"""Market-quote analytics on Spark, from raw API responses through the Bronze, Silver and Gold layers."""

__version__ = "0.1.0"
