"""Column expressions for numbers, timestamps, symbols and CSV fields. All of them run in the JVM."""
