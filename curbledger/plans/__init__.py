"""Pipeline runs. Layers exchange data only through catalog tables, so each can run independently."""
