"""Returns, indicators, risk, indices and co-movement, computed from daily bars."""
