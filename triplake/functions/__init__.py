"""Column expressions used across operators; all of them run in the JVM."""
