"""Readers and conformers for the trip files, the zone lookup and the refresh audit log."""
