"""Reports for dashboards, budgets and statements, built from the gold layer."""
