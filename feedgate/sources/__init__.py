"""Sources: the landing tables, catalog tables and the line-per-row file text."""
