"""Column expressions for JSON text, decimals, times and hashes. All of them run in the JVM."""
