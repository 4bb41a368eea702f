"""Drug-safety report pipeline, from fetched pages to the Gold fact table."""
