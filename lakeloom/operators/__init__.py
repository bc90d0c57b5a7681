"""DataFrame-to-DataFrame transformations, all designed to tolerate heavily skewed keys."""
