"""Column expressions for strings, timestamps, numbers, coordinates and JSON. All run in the JVM."""
