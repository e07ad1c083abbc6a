"""Structured Streaming forms of the event-driven rules: activity ingestion, live stock, live
shifts, login throttling and message outboxes. Each has a batch form elsewhere in the package and
gives the same final result over the same events."""
