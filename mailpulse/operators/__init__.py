"""DataFrame-to-DataFrame operators of the event store and the monitor."""
