"""The study's jobs: each reads raw tables and returns a result DataFrame."""
