"""Jobs that write tables: the dashboard refresh and the export history merge."""
