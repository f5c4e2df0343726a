"""Gold rules applied to the full quote history, which the Gold tables do not retain because they are overwritten."""
