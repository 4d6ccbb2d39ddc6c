"""Data sources and sinks: landing folders, color files and warehouse tables."""
