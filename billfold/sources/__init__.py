"""Data sources and sinks: input tables, file folders, stored tables and model endpoints."""
