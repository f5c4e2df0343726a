"""Per-symbol price history: bars, daily metrics, averages and signals."""
