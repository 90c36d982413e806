"""Column expressions for JSON, CSV and dirty text cells. All of them run inside the JVM."""
