"""Readers and writers for raw deliveries, the zone lookup, scoring requests and the warehouse."""
