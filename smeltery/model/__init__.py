"""The source database's data model: table schemas, keys and enumerated values."""
