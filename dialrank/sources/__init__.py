"""Data sources and sinks: schema definitions, the warehouse, exports and persisted tables."""
