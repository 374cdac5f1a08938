"""The reading-service warehouse built from the generic operators: loads,
dimensions, facts, rollups, wide marts, reports, analytics, checks, models and
the refresh jobs."""
