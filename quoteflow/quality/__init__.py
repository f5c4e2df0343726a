"""Data quality monitoring: dropped rows, feed health and price anomalies."""
