"""DataFrame transformations that are independent of input paths."""
