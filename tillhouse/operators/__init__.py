"""Domain-independent DataFrame operators, all robust to key skew."""
