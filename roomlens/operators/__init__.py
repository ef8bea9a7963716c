"""DataFrame -> DataFrame operators, keyed by room and day unless stated."""
