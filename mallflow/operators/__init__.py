"""DataFrame -> DataFrame building blocks; each works on tables and streams alike."""
