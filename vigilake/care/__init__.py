"""Admission, transfer and discharge events."""
