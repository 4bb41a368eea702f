"""Column expressions for parsing untrusted text and JSON, UTC time handling and safe division."""
