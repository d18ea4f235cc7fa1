"""Data sources and sinks: landing files, stored datasets and warehouse tables."""
