"""Column expressions for row-level logic that runs in the JVM."""
