"""Plans: the star schema, the reports, the loads and runnable jobs."""
