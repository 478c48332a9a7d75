"""Column expressions for timestamps, locations, row keys and text. All are evaluated in the JVM."""
