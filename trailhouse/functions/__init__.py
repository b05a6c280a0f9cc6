"""Column expressions for event data, shared by batch and streaming jobs."""
