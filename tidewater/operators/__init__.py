"""Reusable DataFrame operators: parsing, batch assignment, newest-row selection,
ordered prefix scans and the incremental counter step."""
