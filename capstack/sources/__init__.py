"""Reading the raw tables and writing result tables."""
