"""Data quality reports, and checks that fail a run or emit warnings."""
