"""Writers: CSV exports and catalog tables and views."""
