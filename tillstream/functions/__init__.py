"""Column expressions for timestamps, monetary amounts and CSV parsing. All of them run inside the JVM."""
