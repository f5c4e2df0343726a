"""Cross-symbol and market-wide analytics."""
