"""Domain-agnostic, skew-tolerant operators for joins, guards, IDs, sequences and graphs."""
