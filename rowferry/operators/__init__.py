"""DataFrame transformations. None of them modifies the caller's tables."""
