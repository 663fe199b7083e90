"""Data quality audits for the feeds and the manually maintained area tables."""
