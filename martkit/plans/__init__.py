"""The shop model: rules, loads, warehouse, reports, analytics and runnable jobs."""
