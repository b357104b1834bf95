"""Reader activity: packed histories, live events, training interactions and related reports."""
