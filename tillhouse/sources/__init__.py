"""Data sources and sinks: the versioned table store, CSV feeds and remote databases."""
