"""Structured Streaming jobs: the register and the feed loaded as they land, with indicators kept current."""
