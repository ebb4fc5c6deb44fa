"""End-to-end jobs that compose operators and models, and control which results are persisted and where."""
