"""Column expressions for parsing, exact arithmetic, timezone-naive timestamps and hash keys."""
