"""Structured Streaming jobs over stored tables read as streams."""
