"""Data sources and sinks: the headline service, topics and tables."""
