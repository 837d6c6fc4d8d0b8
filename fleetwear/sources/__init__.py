"""Data sources and sinks: input tables, CSV formats and the workspace."""
