"""Lookup tables for counties and the population and unemployment indicators."""
