"""Jobs that write tables: clean loads, replay-safe merges and report history."""
