"""Writers for directories, catalog tables, per-file tables and incrementally updated tables."""
