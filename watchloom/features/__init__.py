"""Feature tables. Each module defines how one table is computed, stored and refreshed."""
