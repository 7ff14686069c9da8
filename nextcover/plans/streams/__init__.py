"""Jobs that backfill the streaming tables from the stored exports."""
