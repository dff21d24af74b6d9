"""Jobs that write tables, and the reports computed from the loaded state."""
