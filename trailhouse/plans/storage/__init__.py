"""Table layout and maintenance."""
