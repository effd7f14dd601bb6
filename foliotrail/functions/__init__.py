"""Column expressions for parsing statement text and formatting numbers. All of them run in the JVM."""
