"""Domain-agnostic DataFrame operators designed to handle data skew from hot keys."""
