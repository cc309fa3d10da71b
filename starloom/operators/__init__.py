"""DataFrame transformations that are independent of the registry and of table storage.

Each operator is designed for skewed input, where a single key may account for a third of all rows.
"""
