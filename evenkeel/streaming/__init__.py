"""Tables updated incrementally from batch loads and streams, handling late, duplicate and corrected rows."""
