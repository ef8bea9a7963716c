"""Operators that prepare training text: filtering, deduplication, mixing, tokenising, archives."""
