"""Plans: rule tables and whole analysis runs composed from the operators."""
