"""Column expressions that run inside Spark's generated code; no Python per row."""
from keygraph.functions.keys import join_key, relative_key, split_key, valid_key, valid_op, within_scope
from keygraph.functions.paths import closing_loop, format_path, min_position, occurrences, rotate

__all__ = [
    
    "join_key", "relative_key", "split_key", "valid_key", "valid_op", "within_scope",
    "closing_loop", "format_path", "min_position", "occurrences", "rotate",
]
