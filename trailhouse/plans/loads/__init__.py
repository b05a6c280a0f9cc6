"""Loading the star schema."""
