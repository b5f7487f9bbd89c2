"""Data sources and sinks: typed inputs, stored tables and the shared work directory."""
