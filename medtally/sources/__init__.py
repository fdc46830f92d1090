"""Reading source tables and staged extracts, and writing targets."""
