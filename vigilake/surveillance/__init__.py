"""Weekly case and death counts, from the source extract to the Gold fact table."""
