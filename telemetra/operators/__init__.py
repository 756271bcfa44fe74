"""DataFrame-to-DataFrame operators over readings, tables and progress events."""
