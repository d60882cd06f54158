"""Tree ensemble scoring and serialization to tables and PMML."""
