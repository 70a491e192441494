"""Dashboard tables: yearly performance, rankings, totals and approximate statistics."""
