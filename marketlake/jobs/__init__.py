"""Jobs: ingest, transform, warehouse load, model build and end-to-end refreshes."""
