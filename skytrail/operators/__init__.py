"""DataFrame -> DataFrame operators: messages, sessions, tracks, lookups."""
