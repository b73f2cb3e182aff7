"""Tables maintained with Structured Streaming that tolerate late and duplicate records."""
