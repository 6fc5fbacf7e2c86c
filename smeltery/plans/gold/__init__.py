"""Gold layer: five scored, denormalised tables and their history marts."""
