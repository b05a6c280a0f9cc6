"""Session, page and audience analytics."""
