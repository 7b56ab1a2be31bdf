"""Log readers, output tables and scratch storage."""
