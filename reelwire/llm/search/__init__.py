"""Exact top-k search over vectors, with one KD-tree per shard."""
