"""Reusable column expressions that define each business rule in one place."""
