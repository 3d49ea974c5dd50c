"""Column expressions shared by the operators."""

from basketry.functions.columns import day_name, key_hash, parse_int_id, safe_ratio

__all__ = ["day_name", "key_hash", "parse_int_id", "safe_ratio"]
