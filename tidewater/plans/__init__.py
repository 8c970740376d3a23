"""Layered jobs built from the rules and operators."""
