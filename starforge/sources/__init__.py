"""Raw extract schemas and readers, the warehouse catalog and seed files."""
