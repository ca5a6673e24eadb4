"""Input schemas and I/O for files, catalog tables and the shared working directory."""
