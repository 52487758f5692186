"""DataFrame -> DataFrame operators on record tables, commits, outbox rows and trades."""
