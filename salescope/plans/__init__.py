"""Jobs that write: the monthly load cycle, report refresh and in-place merges."""
