"""Query plans: silver recipes, analytics, star schema, profiling and discovery."""
