"""Readers and writers for the study's input and output tables."""
