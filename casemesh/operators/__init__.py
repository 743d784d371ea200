"""Relational operators of the loads: conforming, lookups, links, de-duplication,
skew-safe joins, address resolution and hierarchy walks."""
