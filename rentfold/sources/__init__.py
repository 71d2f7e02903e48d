"""Schema definitions, and readers and writers for files, tables and the reporting database."""
