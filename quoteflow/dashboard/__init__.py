"""Dashboard datasets: current quotes per symbol and per-watchlist views."""
