"""End-to-end batch jobs, each with one entry point."""
