"""Standing loads: files appended to tables as they land (Structured Streaming)."""
