"""Generic operators that work on any table: quality checks, profiles, diffs, keys, statistics."""
