"""Reading landed tables, the raw layer and catalog tables; loading and publishing."""
