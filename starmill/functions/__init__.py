"""Column expressions for parsing and cleaning dirty text. All of them run inside the JVM."""
