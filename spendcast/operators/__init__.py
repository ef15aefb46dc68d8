"""DataFrame operators not built into Spark. Each stays parallel under heavy key skew."""
