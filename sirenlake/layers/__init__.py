"""DataFrame transformations that define the bronze, silver and gold tables."""
