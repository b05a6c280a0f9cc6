"""Purchase and revenue analytics."""
