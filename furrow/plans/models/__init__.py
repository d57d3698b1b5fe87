"""Per-commodity correlations, regressions and other models of value change."""
