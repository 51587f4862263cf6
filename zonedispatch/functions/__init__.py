"""Column expressions: request routes, JSON field checks, times, ids and amounts."""
