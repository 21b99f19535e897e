"""Readers for the reading feeds, the station registry and the zone lookup,
and for the legacy wide per-metric exports."""
