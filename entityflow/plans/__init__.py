"""End-to-end jobs and sinks."""
