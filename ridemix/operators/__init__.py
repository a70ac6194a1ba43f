"""Domain-independent DataFrame transformations that stay parallel on skewed keys."""
