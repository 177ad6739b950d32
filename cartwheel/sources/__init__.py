"""Raw extracts: declared schemas, keys, relationships, readers and the bronze load."""
