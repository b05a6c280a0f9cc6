"""Feed health monitoring."""
