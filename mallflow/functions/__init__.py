"""Column expressions shared by batch, SQL and streaming plans."""
