"""The jobs of the warehouse as Spark plans: geography, feeds, staged daily
lines, warehouse loads, facts and diagnostics."""
