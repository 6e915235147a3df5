"""Writers for feeds, archives and tables, with a matching reader for each storage layout."""
