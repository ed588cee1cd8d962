"""Reports for the five standard business questions, and their follow-up analyses."""
