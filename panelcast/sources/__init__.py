"""Readers for the wide count tables, the report feed and the weather table; writers for results."""
