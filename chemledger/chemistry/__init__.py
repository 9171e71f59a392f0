"""Derive atoms, bonds, identifiers and coordinates from SMILES without an external toolkit."""
