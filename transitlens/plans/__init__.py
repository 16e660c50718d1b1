"""Reports built from the typed tables and the operators."""
