"""Reading and writing the tables, the request log and JSON records."""
