"""Generic DataFrame operators: ranking, incremental appends, size-checked
broadcast joins, ordered aggregation and connected components."""
from civiclake.operators.ranking import first_per_group, first_turn_per_key, top_k, top_k_per_group

__all__ = ["first_per_group", "first_turn_per_key", "top_k", "top_k_per_group"]
