"""Reading landed payloads and tables, and publishing results."""
