"""Reading and writing: source tables, raw feeds, dictionaries, exports."""
