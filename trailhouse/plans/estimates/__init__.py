"""Sketches and samples."""
