"""DataFrame -> DataFrame operators over sources, change events and the event log."""
