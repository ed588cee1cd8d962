"""The analysis view, the four status cubes and their reconciliation."""
