"""Structured Streaming jobs. None uses a watermark, because late data must never be dropped."""
