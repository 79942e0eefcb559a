"""Read input tables and files, and publish job output."""
