"""Jobs that compose operators: per-query entry points, daily stages, the daily chain."""
