"""Table storage: locations, writes, updates and releases."""
