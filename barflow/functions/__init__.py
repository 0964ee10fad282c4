"""Column-level helpers: strict text parsing, object-key mapping, notification decoding."""
