"""Column expressions for text, JSON, numbers, timestamps, job statuses and SMILES."""
