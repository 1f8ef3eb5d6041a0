"""Raw input schemas and readers for tables, streams and directories."""
