"""Byte-level byte-pair encoding (BPE) by dynamic programming over prefixes."""
