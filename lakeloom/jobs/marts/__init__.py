"""Customer data marts that serve the sales rep application."""
