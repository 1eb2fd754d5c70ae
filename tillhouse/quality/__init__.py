"""Constraint checks, audits and quarantined loads."""
