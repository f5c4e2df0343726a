"""DataFrame transformations that define the Bronze, Silver and Gold layers."""
