"""Reading and writing tables: files, catalog tables, archived CSV lines and resumable outputs."""
