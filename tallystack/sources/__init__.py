"""Sources: landed extract files, raw record tables and file readers."""
